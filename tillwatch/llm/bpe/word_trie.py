"""Batch BPE encoding of words by trie traversal.

Dropping the last token of a BPE encoding gives the encoding of the remaining prefix (Berglund and van der Merwe,
2023), so the only state needed is the last token of each prefix. Among the tokens that a prefix ends with, this is the
one that is compatible with the last token of the preceding prefix, meaning no merge crosses their boundary. A
depth-first traversal computes it once per trie node, regardless of how many words share the node.
"""

from array import array
from collections.abc import Iterable, Iterator

from tillwatch.llm.bpe.vocabulary import Vocabulary

# Caches are cleared when they exceed this size, to bound memory use per task.
MAX_CACHE_ENTRIES = 500_000

# A node maps a byte to a child node, or directly to the word if only one remains. END keys a word ending at the node.
END = -1
Trie = dict[int, "Trie | bytes"]


def build_trie(words: Iterable[bytes]) -> Trie:
    """Build a trie from ``words``, which must be distinct."""
    root = {}
    for word in words:
        node = root
        for depth, byte in enumerate(word, start=1):
            child = node.get(byte)
            if child is None:
                node[byte] = word
                break
            if type(child) is bytes:
                child = node[byte] = {
                    child[depth] if depth < len(child) else END: child
                }
            node = child
        else:
            node[END] = word
    return root


class Tail(dict):
    """Automaton state for the longest suffix of the input so far that is a prefix of some token.

    Maps the next byte to the next state, building transitions lazily. ``endings`` lists the ``(id, length)`` of each
    token that the input ends with, longest first.
    """

    __slots__ = ("text", "endings", "encoder")

    def __init__(self, text: bytes, encoder: "TrieEncoder"):
        self.text, self.encoder = text, encoder
        suffixes = [text[start:] for start in range(len(text))]
        self.endings = [
            (encoder.tokens[suffix], len(suffix))
            for suffix in suffixes
            if suffix in encoder.tokens
        ]

    def __missing__(self, byte: int) -> "Tail":
        states = self.encoder.tails
        text = self.text + bytes([byte])
        while text not in states:
            text = text[1:]
        if states[text] is None:
            states[text] = Tail(text, self.encoder)
        self[byte] = states[text]
        return states[text]


class TrieEncoder:
    """BPE word encoder for ``vocabulary``. ``tokens`` maps the bytes of each reachable token to its id."""

    def __init__(self, vocabulary: Vocabulary, tokens: dict[bytes, int]):
        self.vocabulary, self.tokens = vocabulary, tokens
        self.tails = {
            text[:end]: None for text in tokens for end in range(1, len(text) + 1)
        }
        self._start = Tail(b"", self)
        self._lengths = [len(text) for text in vocabulary.spellings]
        self._apart = {}

    def encode(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Yield each word with its token ids packed as 32-bit integers. ``words`` must be distinct."""
        if len(self._apart) > MAX_CACHE_ENTRIES:
            self._apart.clear()
        cache = self._apart
        special = self.vocabulary.special
        lengths = self._lengths
        stride = len(self._lengths)
        # The last token of each prefix on the path to the current node, indexed by prefix length.
        last_tokens = [-1]
        stack = [(iter(build_trie(words).items()), 0, self._start)]
        while stack:
            children, parent_depth, parent_state = stack[-1]
            for first_byte, child in children:
                depth = parent_depth
                state = parent_state
                is_leaf = type(child) is bytes
                del last_tokens[depth + 1 :]
                for byte in child[depth:] if is_leaf else (first_byte,):
                    depth += 1
                    state = state[byte]
                    for token, length in state.endings:
                        # A single byte is the last candidate, and a token spanning the whole prefix has no predecessor.
                        if length == 1 or length == depth:
                            break
                        previous = last_tokens[depth - length]
                        compatible = cache.get(previous * stride + token)
                        if compatible is None:
                            compatible = cache[previous * stride + token] = (
                                self.vocabulary.stay_apart(previous, token)
                            )
                        if compatible:
                            break
                    last_tokens.append(token)
                if not is_leaf:
                    stack.append((iter(child.items()), depth, state))
                    break
                ids = (
                    [special[child]]
                    if child in special
                    else _backtrack_tokens(last_tokens, lengths)
                )
                yield child, array("i", ids).tobytes()
            else:
                stack.pop()


def _backtrack_tokens(last_tokens: list[int], lengths: list[int]) -> list[int]:
    ids, depth = [], len(last_tokens) - 1
    while depth:
        ids.append(last_tokens[depth])
        depth -= lengths[ids[-1]]
    return ids[::-1]
