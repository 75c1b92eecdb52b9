"""Detect protected entities in text: direct identifiers and caller-supplied names."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
import xxhash

from pricewright.llm.identifiers import Span, normalise_entity, find_identifiers
from pricewright.llm.terms import TermSplitter

NAMED_ENTITY_KIND = "protected"

_TERM = re.compile(r"[^\W_]+")


class EntityFinder:
    """Finds entities in time linear in the text length, regardless of the number of names.

    Names match on whole terms, ignoring case and punctuation between terms. Overlaps are resolved
    by leftmost-longest match. A name without letters or digits never matches.
    """

    def __init__(self, names: Sequence[str] = ()) -> None:
        self.splitter = TermSplitter()
        terms = self.splitter.split(pa.array(names, pa.string()))
        keys = terms.keys.tolist()
        self._names = {
            tuple(keys[start:end]) for start, end in pairwise(terms.firsts)
        } - {()}
        lengths_by_key = defaultdict(set)
        for name in self._names:
            lengths_by_key[name[0]].add(len(name))
        self._lengths_by_first = {
            key: sorted(lengths, reverse=True)
            for key, lengths in lengths_by_key.items()
        }

    def find(self, text: str) -> list[Span]:
        """Return the identifier spans followed by the name spans."""
        return [*find_identifiers(text), *(self._named(text) if self._names else ())]

    def _named(self, text: str) -> Iterator[Span]:
        terms = self.splitter.split(pa.array([text]))
        match_end = 0
        keys = terms.keys.tolist()
        for start, key in enumerate(keys):
            for length in (
                self._lengths_by_first.get(key, ()) if start >= match_end else ()
            ):
                if (name := tuple(keys[start : start + length])) in self._names:
                    match_end = start + len(name)
                    yield Span(
                        NAMED_ENTITY_KIND,
                        int(terms.starts[start]),
                        int(terms.ends[match_end - 1]),
                    )
                    break


def entity_key(text: str, span: Span) -> int:
    """Return a 63-bit hash of the normalised entity, so formatting variants share one key."""
    entity = normalise_entity(text, span)
    if span.kind == NAMED_ENTITY_KIND:
        entity = " ".join(_TERM.findall(entity.casefold()))
    return xxhash.xxh3_64_intdigest(entity.encode()) >> 1
