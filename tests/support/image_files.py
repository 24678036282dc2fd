"""Builders for synthetic test images with valid headers but no real pixel data."""

import struct
import zlib
from collections.abc import Iterable


def make_png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def png(width: int, height: int, bit_depth: int = 8, colour_type: int = 2) -> bytes:
    header = struct.pack(">IIBBBBB", width, height, bit_depth, colour_type, 0, 0, 0)
    chunks = {b"IHDR": header, b"IDAT": zlib.compress(bytes(40)), b"IEND": b""}
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        make_png_chunk(*chunk) for chunk in chunks.items()
    )


def jpeg(width: int, height: int, components: int = 3, comments: int = 0) -> bytes:
    # Fill each comment segment with bytes that look like start-of-frame (SOF) markers.
    comment = b"\xff\xfe" + struct.pack(">H", 60_002) + b"\xff\xc0" * 30_000
    huffman_table = b"\xff\xc4\x00\x04\x00\x00"
    frame_header = struct.pack(
        ">HBHHB", 8 + 3 * components, 8, height, width, components
    )
    frame = b"\xff\xff\xc2" + frame_header + bytes(3 * components)
    return b"\xff\xd8" + comment * comments + huffman_table + frame + b"\xff\xd9"


def gif(width: int, height: int) -> bytes:
    return b"GIF89a" + struct.pack("<HH", width, height) + bytes(3) + b";"


def bmp(width: int, height: int, bits: int = 24, greys: Iterable[int] = ()) -> bytes:
    header = struct.pack("<IiiHH", 40, width, height, 1, bits) + bytes(24)
    return (
        b"BM" + bytes(12) + header + b"".join(bytes([grey] * 3 + [0]) for grey in greys)
    )


def tiff(
    width: int,
    height: int,
    byte_order: str,
    bits: int,
    photometric: int,
    samples_per_pixel: int,
) -> bytes:
    tags = {
        256: width,
        257: height,
        258: bits,
        262: photometric,
        277: samples_per_pixel,
    }
    entries = (
        struct.pack(f"{byte_order}HHIH2x", tag, 3, 1, value)
        for tag, value in tags.items()
    )
    header = (b"II" if byte_order == "<" else b"MM") + struct.pack(
        f"{byte_order}HIH", 42, 8, len(tags)
    )
    return header + b"".join(entries) + bytes(4)


def webp(width: int, height: int, chunk_type: bytes, alpha: bool = False) -> bytes:
    if chunk_type == b"VP8 ":
        payload = bytes(3) + b"\x9d\x01\x2a" + struct.pack("<HH", width, height)
    elif chunk_type == b"VP8L":
        payload = b"\x2f" + struct.pack(
            "<I", width - 1 | height - 1 << 14 | alpha << 28
        )
    else:
        dimensions = (width - 1).to_bytes(3, "little") + (height - 1).to_bytes(
            3, "little"
        )
        payload = struct.pack("<I", alpha << 4) + dimensions
    chunk = chunk_type + struct.pack("<I", len(payload)) + payload
    return b"RIFF" + struct.pack("<I", len(chunk) + 4) + b"WEBP" + chunk
