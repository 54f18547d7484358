"""File listing and record readers for object stores and shared file systems."""
