"""Words of whole Arrow batches."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_table(spaces: bytes, breaks: bytes = b"") -> bytes:
    """What each byte becomes: ``spaces`` a space, ``breaks`` a line end, A-Z lower case, all others themselves."""
    table = bytearray(range(256))
    for byte in range(ord("A"), ord("Z") + 1):
        table[byte] = byte + 32
    for byte in spaces:
        table[byte] = ord(" ")
    for byte in breaks:
        table[byte] = ord("\n")
    return bytes(table)


def translated(texts: pa.StringArray, table: bytes) -> pa.StringArray:
    """``texts`` (none of them NULL) with each byte replaced by its entry in ``table``, which leaves bytes beyond ASCII alone."""
    if not len(texts):
        return texts
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]].tobytes()
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer((offsets - offsets[0]).tobytes()), pa.py_buffer(data.translate(table)))


class Words(NamedTuple):
    """Words in order: ``distinct[index]``, each from the text numbered ``owner``."""

    distinct: pa.StringArray
    index: np.ndarray
    owner: np.ndarray


def split_words(texts: pa.StringArray) -> Words:
    """The runs of anything but ASCII white space."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten().dictionary_encode()
    index, owner = words.indices.to_numpy(), np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    empty = pc.index(words.dictionary, "").as_py()
    if empty >= 0:
        index, owner = index[index != empty], owner[index != empty]
    return Words(words.dictionary, index, owner)
