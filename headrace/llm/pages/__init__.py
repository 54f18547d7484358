"""Main text extraction for web pages, using templates inferred from each host's pages."""

from headrace.llm.pages.extraction import deduce_templates, extract_main_text

__all__ = ["deduce_templates", "extract_main_text"]
