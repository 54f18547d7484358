"""A minimal immutable AVL tree of distinct keys, with the two operations best fit needs: insert and pop ceiling."""

from __future__ import annotations

from typing import NamedTuple

type Key = tuple[int, int]


class Node(NamedTuple):
    left: Node | None
    key: Key
    right: Node | None
    height: int


def insert(tree: Node | None, key: Key) -> Node:
    if tree is None:
        return _make_node(None, key, None)
    if key < tree.key:
        return _rebalance(insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, insert(tree.right, key))


def pop_ceiling(tree: Node | None, bound: Key) -> tuple[Key | None, Node | None]:
    """Return the smallest key >= `bound` (or None) and the tree with that key removed."""
    if tree is None:
        return None, None
    if tree.key < bound:
        ceiling, right = pop_ceiling(tree.right, bound)
        return ceiling, _rebalance(tree.left, tree.key, right)
    ceiling, left = pop_ceiling(tree.left, bound)
    if ceiling is not None:
        return ceiling, _rebalance(left, tree.key, tree.right)
    successor, right = pop_ceiling(tree.right, bound)
    return tree.key, left if successor is None else _rebalance(left, successor, right)


def _height(tree: Node | None) -> int:
    return tree.height if tree else 0


def _make_node(left: Node | None, key: Key, right: Node | None) -> Node:
    return Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: Node | None, key: Key, right: Node | None) -> Node:
    balance_factor = _height(right) - _height(left)
    if balance_factor > 1:
        inner = right.left
        if _height(inner) > _height(right.right):
            return _make_node(
                _make_node(left, key, inner.left),
                inner.key,
                _make_node(inner.right, right.key, right.right),
            )
        return _make_node(_make_node(left, key, inner), right.key, right.right)
    if balance_factor < -1:
        inner = left.right
        if _height(inner) > _height(left.left):
            return _make_node(
                _make_node(left.left, left.key, inner.left),
                inner.key,
                _make_node(inner.right, key, right),
            )
        return _make_node(left.left, left.key, _make_node(inner, key, right))
    return _make_node(left, key, right)
