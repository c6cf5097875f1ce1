"""Multi-member gzip reader that can skip a corrupt member and recover the records after it."""

import io
import re
import zlib

# The two-byte gzip magic number, followed by the id of DEFLATE, the only compression method in use.
GZIP_MAGIC = b"\x1f\x8b\x08"
COMPRESSED_BYTES_PER_READ = 16 * 1024

_PADDING_PATTERN = re.compile(rb"\0*")


class GzipMembers(io.RawIOBase):
    """Decompressed stream over the gzip members in ``content`` from byte ``start``. Positions begin at ``offset``.

    Reading raises :class:`zlib.error` if a member is corrupt or truncated.
    """

    def __init__(self, content: bytes, start: int = 0, offset: int = 0):
        self._content, self._offset = content, offset
        self._begin_member(start)

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._offset

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and self._start < len(self._content):
            decompressor = self._member
            chunk = self._content[self._place : self._place + COMPRESSED_BYTES_PER_READ]
            decompressed = decompressor.decompress(chunk, len(buffer))
            self._place += len(chunk) - len(
                decompressor.unused_data or decompressor.unconsumed_tail
            )
            if decompressor.eof:
                self._begin_member(self._place)
            elif not (decompressed or chunk):
                raise zlib.error("The file ends inside a member.")
        buffer[: len(decompressed)] = decompressed
        self._offset += len(decompressed)
        return len(decompressed)

    def after_damage(self) -> "GzipMembers":
        """Return a stream that resumes after the corrupt member. The lost data advances the offset by one byte."""
        start = self._content.find(GZIP_MAGIC, self._start + 1)
        return GzipMembers(
            self._content, len(self._content) if start < 0 else start, self._offset + 1
        )

    def _begin_member(self, position: int) -> None:
        self._start = self._place = _PADDING_PATTERN.match(
            self._content, position
        ).end()
        self._member = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
