"""Column expressions for the binary wire frames.

All integers on the wire are unsigned 32-bit big-endian; text is UTF-8 and
lengths count bytes.  Everything here is a plain Spark ``Column`` so that
decoding and encoding stay inside the JVM, take part in whole-stage codegen
and let Catalyst prune and reuse sub-expressions.

Decoding follows the producer's reader exactly: every slice stops at the end
of the frame, a missing integer reads as 0, a partial integer is read from
the bytes present, and trailing bytes are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatsieve.schemas import UINT32_MAX


def _clamp_offset(offset: Column, size: Column) -> Column:
    """1-based start position for ``substring``, never past ``size + 1``.

    Offsets can exceed the int range when a frame declares a huge length,
    so they are clamped against the frame size before the cast.
    """
    return (F.least(offset, size) + F.lit(1)).cast("int")


def byte_slice(value: Column, offset: Column, length: Column, size: Column) -> Column:
    """Bytes ``[offset, offset + length)`` of ``value``, cut at its end."""
    return F.substring(value, _clamp_offset(offset, size), F.least(length, size).cast("int"))


def uint32_at(value: Column, offset: Column, size: Column) -> Column:
    """Unsigned big-endian integer starting at byte ``offset`` (from 0).

    A slice cut by the end of the frame is read from the bytes present and
    an empty slice reads as 0.
    """
    raw = byte_slice(value, offset, F.lit(4), size)
    return F.coalesce(F.conv(F.hex(raw), 16, 10).cast("bigint"), F.lit(0).cast("bigint"))


def utf8_text(raw: Column) -> Column:
    """Bytes reinterpreted as a string; check with :func:`is_utf8` first."""
    return raw.cast("string")


def is_utf8(text: Column) -> Column:
    """True when the bytes behind ``text`` are well-formed UTF-8."""
    return F.is_valid_utf8(text)


def uint32_bytes(n: Column) -> Column:
    """4-byte big-endian encoding of an id; null for one outside the 32-bit range."""
    return F.when(in_uint32_range(n), F.unhex(F.lpad(F.hex(n), 8, "0")))


def in_uint32_range(n: Column) -> Column:
    return n.between(0, UINT32_MAX)


def utf8_bytes(s: Column) -> Column:
    return F.encode(s, "UTF-8")


def message_fields(value: Column) -> dict[str, Column]:
    """Decoded fields of a message frame, plus the validity of its text.

    Layout: id(4) sender_id(4) recipient_id(4) S(4) subject(S) B(4) body(B).
    """
    size = F.octet_length(value).cast("bigint")
    subject_len = uint32_at(value, F.lit(12), size)
    subject_raw = byte_slice(value, F.lit(16), subject_len, size)
    body_len = uint32_at(value, F.lit(16) + subject_len, size)
    body_raw = byte_slice(value, F.lit(20) + subject_len, body_len, size)
    subject = utf8_text(subject_raw)
    body = utf8_text(body_raw)
    return {
        "id": uint32_at(value, F.lit(0), size),
        "sender_id": uint32_at(value, F.lit(4), size),
        "recipient_id": uint32_at(value, F.lit(8), size),
        "subject": subject,
        "body": body,
        "text_ok": is_utf8(subject) & is_utf8(body),
    }


def message_frame(
    id_: Column, sender: Column, recipient: Column, subject: Column, body: Column
) -> Column:
    """Canonical message frame of already validated fields."""
    return F.concat(
        uint32_bytes(id_),
        uint32_bytes(sender),
        uint32_bytes(recipient),
        uint32_bytes(F.octet_length(subject)),
        utf8_bytes(subject),
        uint32_bytes(F.octet_length(body)),
        utf8_bytes(body),
    )


def block_fields(value: Column) -> dict[str, Column]:
    """Decoded fields of a block frame: source(4) then target(4)."""
    size = F.octet_length(value).cast("bigint")
    return {
        "source_user_id": uint32_at(value, F.lit(0), size),
        "target_user_id": uint32_at(value, F.lit(4), size),
    }


def block_frame(source: Column, target: Column) -> Column:
    return F.concat(uint32_bytes(source), uint32_bytes(target))


def key_bytes(text: str) -> Column:
    """A producer key such as ``msg`` as binary."""
    return F.lit(text.encode("utf-8"))
