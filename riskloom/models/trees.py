"""Flat-array representation of binary trees, used by all tree models in memory and on disk."""

from collections.abc import Sequence
from typing import NamedTuple

LEAF = -1
TREE_SCHEMA = "feature array<bigint>, value array<double>, left array<bigint>"


class Tree(NamedTuple):
    """A tree rooted at node 0. A row goes to node ``left`` if its ``feature`` is below ``value``, else to ``left + 1``.

    For leaf nodes, ``feature`` is :data:`LEAF` and ``value`` is the tree's output.
    """

    feature: Sequence[int]
    value: Sequence[float]
    left: Sequence[int]
