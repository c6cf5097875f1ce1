"""A byte-level BPE vocabulary, loaded from a tokenizer's JSON file."""

import json
import math
import os
from dataclasses import dataclass
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Tokenizer files store these bytes as the matching Latin-1 character. Other bytes map to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and merge rules.

    ``spellings`` holds each token's bytes, and ``origins`` holds the ``(rank, left id, right id)`` of the merge that
    produces it, with rank -1 if there is none. Both are indexed by token id. ``ranks`` maps each mergeable pair to
    its rank. ``special`` maps the special tokens, which are matched before pre-tokenization, to their ids.
    """

    spellings: list[bytes]
    origins: list[tuple[int, int, int]]
    ranks: dict[tuple[int, int], int]
    special: dict[bytes, int]

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load the file ``name`` from ``folder`` (default ``$TOKENIZER_DIR``). Only the driver needs the file."""
        path = Path(
            os.environ[TOKENIZER_DIR_ENV_VAR] if folder is None else folder, name
        )
        config = json.loads(path.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{name} is not a plain byte-level BPE tokenizer.")
        ids = config["model"]["vocab"]
        special = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        to_latin1 = dict(
            enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)), start=0x100)
        )
        id_to_bytes = {
            token: text.translate(to_latin1).encode("latin-1", "replace")
            for text, token in ids.items()
        }
        id_to_bytes |= {token: text for text, token in special.items()}
        token_bytes = [
            id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 1)
        ]

        origins = [(-1, -1, -1)] * len(token_bytes)
        ranks = {}
        seen = set()
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left + right in seen:
                raise ValueError(
                    f"{name} makes the token {left + right!r} twice, or uses it before it is made."
                )
            seen.update((left, right, left + right))
            origins[ids[left + right]] = (rank, ids[left], ids[right])
            ranks[ids[left], ids[right]] = rank
        if len({text for text in token_bytes if len(text) == 1}) < 256:
            raise ValueError(f"{name} lacks a token for some byte.")
        return cls(token_bytes, origins, ranks, special)

    def stay_apart(self, left: int, right: int, before: float = math.inf) -> bool:
        """Return True if no merge ranked below ``before`` crosses the boundary when encoding the two tokens' bytes.

        Undoes the merges that produced the tokens in reverse order. At each step, the pair at the boundary must not
        have a merge that takes priority over the one just undone. Merges of equal rank apply left to right.
        """
        ranks, origins = self.ranks, self.origins
        while ranks.get((left, right), before) >= before:
            left_rank, _, left_end = origins[left]
            right_rank, right_start, _ = origins[right]
            if left_rank > right_rank:
                left, before = left_end, left_rank
            elif right_rank >= 0:
                right, before = right_start, right_rank + 1
            else:
                return True
        return False

    def reachable_tokens(self) -> dict[bytes, int]:
        """Map each byte sequence that encodes to a single token to its id. Merging never produces any other token."""
        reachable = {
            token for token, text in enumerate(self.spellings) if len(text) == 1
        }
        for token, (rank, left, right) in sorted(
            enumerate(self.origins), key=lambda item: item[1]
        ):
            if (
                left in reachable
                and right in reachable
                and self.stay_apart(left, right, before=rank)
            ):
                reachable.add(token)
        return {self.spellings[token]: token for token in reachable}


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = [
        token[flag]
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not any(
            [
                config["normalizer"],
                pre_tokenizer["add_prefix_space"],
                *map(model.get, options),
                *flags,
            ]
        )
    )
