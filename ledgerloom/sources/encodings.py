"""Validate and decode raw text in the JVM. Supports UTF-8 and any ASCII-compatible single-byte encoding."""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF8 = "utf-8"
LATIN1 = "latin-1"


def is_decodable(text: Column, encoding: str) -> Column:
    """Check whether all bytes of `text` are valid in `encoding`."""
    if _is_utf8(encoding):
        return F.is_valid_utf8(text)
    invalid_bytes = "".join(
        byte for byte, char in _build_high_byte_map(encoding).items() if char == "�"
    )
    return (
        ~as_latin1(text).rlike(f"[{invalid_bytes}]") if invalid_bytes else F.lit(True)
    )


def decoded(text: Column, encoding: str) -> Column:
    if _is_utf8(encoding):
        return text
    char_map = {
        byte: char
        for byte, char in _build_high_byte_map(encoding).items()
        if byte != char
    }
    return (
        F.translate(as_latin1(text), "".join(char_map), "".join(char_map.values()))
        if char_map
        else as_latin1(text)
    )


def as_latin1(text: Column) -> Column:
    """Decode as Latin-1, which losslessly maps each byte to the code point of the same value."""
    return F.decode(text.cast("binary"), "ISO-8859-1")


def _is_utf8(encoding: str) -> bool:
    return codecs.lookup(encoding).name in (UTF8, "utf-8-sig")


def _build_high_byte_map(encoding: str) -> dict[str, str]:
    """Map bytes 128-255, keyed by their Latin-1 characters, to the characters they represent in `encoding`."""
    chars = [
        codecs.getincrementaldecoder(encoding)("replace").decode(bytes([byte]))
        for byte in range(256)
    ]
    if not all(chars) or chars[:128] != list(map(chr, range(128))):
        raise ValueError(
            f"{encoding} is neither UTF-8 nor a single-byte encoding that extends ASCII"
        )
    return {chr(byte): chars[byte] for byte in range(128, 256)}
