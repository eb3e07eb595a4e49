"""Boolean trigram queries from regular expressions.

A text can only match an expression if it has the trigrams of the fixed
strings in it. ``trigram_query`` reads those off the parsed expression, in
lower case: a list of clauses, of which a matching text has all trigrams of at
least one. An expression that can match without any fixed string of three
characters has no such query.
"""

from __future__ import annotations

from itertools import product
from re import _constants as kinds
from re import _parser as parser

#: Stands for text that is not fixed; no trigram spans it.
GAP = "\0"


def _strings(tree, most: int = 200) -> list[str]:
    """The fixed strings of each way to match ``tree``, with ``GAP`` between them."""
    found = [""]
    for kind, value in tree:
        if kind is kinds.LITERAL:
            step = [chr(value).lower()]
        elif kind is kinds.IN and len(value) <= 8 and all(k is kinds.LITERAL for k, _ in value):
            step = sorted({chr(v).lower() for _, v in value})
        elif kind is kinds.BRANCH:
            step = [s for branch in value[1] for s in _strings(branch, most)]
        elif kind is kinds.SUBPATTERN:
            step = _strings(value[-1], most)
        elif kind is kinds.MAX_REPEAT and value[:2] == (0, 1):
            step = ["", *_strings(value[2], most)]
        elif kind is kinds.MAX_REPEAT and value[0] > 0:
            step = [s + GAP for s in _strings(value[2], most)]
        elif kind is kinds.AT:
            step = [""]
        else:
            step = [GAP]
        found = [a + b for a, b in product(found, step if len(found) * len(step) <= most else [GAP])]
    return found


def trigram_query(pattern: str) -> list[list[str]] | None:
    """The clauses of ``pattern``'s query, or None if some match needs no trigram."""
    clauses = {frozenset(run[k:k + 3] for run in s.split(GAP) for k in range(len(run) - 2)) for s in _strings(parser.parse(pattern))}
    if frozenset() in clauses:
        return None
    return sorted(sorted(c) for c in clauses if not any(other < c for other in clauses))
