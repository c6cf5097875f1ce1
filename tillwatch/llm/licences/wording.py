"""Text normalisation for matching documents against licence templates."""

import re

import pyarrow as pa
import pyarrow.compute as pc

# Tags and URL prefixes that precede a licence name, mapped to the equivalent licence notice wording.
DECLARATIONS = {
    b"creativecommons.org/licenses/": b" licensed under cc ",
    b"creativecommons.org/publicdomain/zero/": b" licensed under cc0 ",
    b"licence:": b"license licensed under ",
    b"license:": b"license licensed under ",
    b"opensource.org/licenses/": b" licensed under ",
    b"spdx-license-identifier:": b" licensed under ",
}
# Synonyms and spelling variants found in licence notices, mapped to their canonical form.
EQUIVALENT_WORDS = {
    b"available": b"licensed",
    b"distributed": b"licensed",
    b"licence": b"license",
    b"licenced": b"licensed",
    b"published": b"licensed",
    b"released": b"licensed",
    b"https": b"http",
    **{b"v%d" % version: b"%d" % version for version in range(1, 5)},
}
# Stop words that do not help identify a licence.
IGNORED_WORDS = (b"a", b"an", b"of", b"terms", b"the", b"v", b"version")

_REPLACEMENTS = EQUIVALENT_WORDS | dict.fromkeys(IGNORED_WORDS, b"")
_ASCII_PUNCTUATION_TO_SPACES = bytes(
    code if code >= 0x80 or chr(code).isalnum() else 0x20 for code in range(256)
)
# U+0080 to U+00BF and U+2000 to U+207F in UTF-8: symbols such as ©, special spaces, dashes and curly quotes.
_MULTIBYTE_PUNCTUATION = re.compile(rb"\xc2[\x80-\xbf]|\xe2[\x80\x81][\x80-\xbf]")


def to_lowercase_utf8(texts: pa.Array) -> list[bytes]:
    """Lowercase each text and return it as UTF-8 bytes."""
    return pc.utf8_lower(texts).cast(pa.binary()).to_pylist()


def normalise_words(text: bytes) -> list[bytes]:
    """Tokenise a :func:`to_lowercase_utf8` text, normalising spelling and dropping punctuation and stop words."""
    if b"\xc2" in text or b"\xe2" in text:
        text = _MULTIBYTE_PUNCTUATION.sub(b" ", text)
    for declaration, notice in DECLARATIONS.items():
        text = text.replace(declaration, notice)
    words = text.translate(_ASCII_PUNCTUATION_TO_SPACES).split()
    return list(filter(None, map(_REPLACEMENTS.get, words, words)))
