"""Minimal image encoders for building test files with known pixel values."""

import struct
import zlib

import numpy as np

from tests.support.image_files import make_png_chunk


def png(
    samples, colour_type: int = 0, bit_depth: int = 8, **extra_chunks: bytes
) -> bytes:
    samples = np.asarray(samples, ">u2" if bit_depth == 16 else np.uint8)
    height, width = samples.shape[:2]
    rows = np.packbits(samples, axis=1) if bit_depth == 1 else samples
    chunks = {
        "IHDR": struct.pack(">IIBBBBB", width, height, bit_depth, colour_type, 0, 0, 0),
        **extra_chunks,
        "IDAT": zlib.compress(b"".join(b"\0" + row.tobytes() for row in rows)),
        "IEND": b"",
    }
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        make_png_chunk(k.encode(), v) for k, v in chunks.items()
    )


def bmp(pixels: np.ndarray) -> bytes:
    height, width = pixels.shape[:2]
    data = b"".join(row[:, ::-1].tobytes() + bytes(width % 4) for row in pixels)
    header = struct.pack("<IiiHH", 40, width, -height, 1, 24) + bytes(24)
    return b"BM" + struct.pack("<III", 54 + len(data), 0, 54) + header + data


def tiff(pixels: np.ndarray) -> bytes:
    height, width = pixels.shape[:2]
    tags = {
        256: width,
        257: height,
        258: 8,
        259: 1,
        262: 2,
        273: 122,
        277: 3,
        278: height,
    }
    tags[279] = pixels.size
    entries = b"".join(
        struct.pack(">HHIH2x", tag, 3, 1, value) for tag, value in tags.items()
    )
    return (
        b"MM"
        + struct.pack(">HIH", 42, 8, len(tags))
        + entries
        + bytes(4)
        + pixels.tobytes()
    )


def gif(indices: np.ndarray, palette: np.ndarray) -> bytes:
    """Encode palette indices as a 128-colour GIF.

    Each LZW code is one byte, provided rows are short and the code table is cleared for each row.
    """
    height, width = indices.shape
    header = (
        b"GIF89a" + struct.pack("<HHBBB", width, height, 0xF6, 0, 0) + palette.tobytes()
    )
    frame = b"," + struct.pack("<HHHHBB", 0, 0, width, height, 0, 7)
    rows = b"".join(bytes([width + 1, 128]) + row.tobytes() for row in indices)
    return header + frame + rows + b"\x01\x81\x00;"


def make_two_tone_jpeg() -> bytes:
    """Build a 16x8 greyscale JPEG with two 8x8 blocks at grey levels 144 and 160."""

    def make_segment(marker: int, body: bytes) -> bytes:
        return struct.pack(">BBH", 0xFF, marker, len(body) + 2) + body

    def make_huffman_table(table_id: int, symbol: int) -> bytes:
        return make_segment(0xC4, bytes([table_id, 1, *bytes(15), symbol]))

    # Each block encodes a DC coefficient delta of +128 (16 grey levels), then an end-of-block code.
    blocks = int(("0" + "10000000" + "0") * 2 + "1111", 2).to_bytes(3)
    tables = (
        make_segment(0xDB, b"\0" + b"\1" * 64)
        + make_huffman_table(0x00, 8)
        + make_huffman_table(0x10, 0)
    )
    frame = make_segment(0xC0, struct.pack(">BHHBBBB", 8, 8, 16, 1, 1, 0x11, 0))
    scan = make_segment(0xDA, bytes([1, 1, 0, 0, 63, 0]))
    return b"\xff\xd8" + tables + frame + scan + blocks + b"\xff\xd9"
