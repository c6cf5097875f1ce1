"""Match passages of a text against licence templates, using the Dice coefficient of their word bigrams.

The coefficient of two sets is twice their intersection size divided by the sum of their sizes. It can reach a
threshold t only if neither set is smaller than t / (2 - t) times the other. This bound prunes templates that share
too few bigrams with the text, and limits the passage length for each remaining candidate.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa

from tillwatch.llm.licences.templates import LicenceTemplate
from tillwatch.llm.licences.wording import to_lowercase_utf8, normalise_words

Bigram = tuple[bytes, bytes]


class Match(NamedTuple):
    """A passage that matches a licence, spanning ``first_word`` to ``last_word`` of the normalised text.

    ``evidence`` is the number of bigrams shared by the passage and the template, minus the number in only one of them.
    """

    licence: str
    dice: float
    evidence: int
    first_word: int
    last_word: int


class TemplateIndex:
    """An inverted index from bigrams to templates, for matches with a Dice score of at least ``min_percent`` percent."""

    def __init__(self, templates: Sequence[LicenceTemplate], min_percent: int):
        if not 1 <= min_percent <= 100:
            raise ValueError(
                f"A Dice threshold lies between 1 and 100 percent, not at {min_percent}."
            )
        texts = to_lowercase_utf8(
            pa.array([template.text for template in templates], pa.string())
        )
        sequences = [list(pairwise(normalise_words(text))) for text in texts]
        self._percent = min_percent
        self._licences = [template.licence for template in templates]
        self._sets = [frozenset(bigrams) for bigrams in sequences]
        self._least_shared = [
            -(-len(bigrams) * min_percent // (200 - min_percent))
            for bigrams in self._sets
        ]
        self._longest_passage = [
            len(bigrams) * (200 - min_percent) // min_percent for bigrams in sequences
        ]
        self._holders = {}
        for template_id, bigrams in enumerate(self._sets):
            for bigram in bigrams:
                self._holders.setdefault(bigram, []).append(template_id)

    def matches(self, words: list[bytes]) -> list[Match]:
        """Return the best match for each licence in a text, ordered by descending evidence.

        Matches never share a bigram position. Where passages overlap, the one with the highest evidence is kept.
        """
        known_bigrams = self._holders.keys() & pairwise(words)
        shared_counts = Counter(
            template_id
            for bigram in known_bigrams
            for template_id in self._holders[bigram]
        )
        candidates = [
            template_id
            for template_id, count in shared_counts.items()
            if count >= self._least_shared[template_id]
        ]
        if not candidates:
            return []
        bigrams = list(pairwise(words))
        positions = [
            position
            for position, bigram in enumerate(bigrams)
            if bigram in known_bigrams
        ]
        matches = [
            match
            for template_id in candidates
            for match in self._passages(template_id, bigrams, positions)
        ]

        best_by_licence = {}
        for match in _drop_overlapping_matches(
            sorted(
                matches, key=lambda match: (-match.evidence, -match.dice, match.licence)
            )
        ):
            best_by_licence[match.licence] = max(
                match, best_by_licence.get(match.licence, match)
            )
        return list(best_by_licence.values())

    def _passages(
        self, template_id: int, bigrams: list[Bigram], positions: list[int]
    ) -> list[Match]:
        """Return the best passages for one template. Each begins at the start of a run of the template's bigrams."""
        template, matches = self._sets[template_id], []
        max_unmatched = 2 * len(template) * (100 - self._percent) // self._percent
        for start in positions:
            if bigrams[start] not in template or (
                start and bigrams[start - 1] in template
            ):
                continue
            shared, unmatched, best_match = set(), set(), None
            for end in range(
                start, min(start + self._longest_passage[template_id], len(bigrams))
            ):
                (shared if bigrams[end] in template else unmatched).add(bigrams[end])
                if len(unmatched) > max_unmatched:
                    break
                total_size = len(shared) + len(unmatched) + len(template)
                dice = 2 * len(shared) / total_size
                if 200 * len(shared) >= self._percent * total_size and (
                    best_match is None or dice > best_match.dice
                ):
                    best_match = Match(
                        self._licences[template_id],
                        dice,
                        3 * len(shared) - total_size,
                        start,
                        end + 1,
                    )
            matches += [best_match] if best_match else []
        return _drop_overlapping_matches(sorted(matches, reverse=True))


def _drop_overlapping_matches(ranked_matches: list[Match]) -> list[Match]:
    non_overlapping, covered_positions = [], set()
    for match in ranked_matches:
        span = range(match.first_word, match.last_word)
        if covered_positions.isdisjoint(span):
            covered_positions.update(span)
            non_overlapping.append(match)
    return non_overlapping
