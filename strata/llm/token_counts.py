"""Token counts per section of a document, from one encoding of the whole document.

Encoding sections one by one gives other tokens than the model will see, since
tokens may cross their borders.  Here each document is encoded once, tokens
are laid over the text by their lengths, and each is joined to the section it
lies in.  A token that crosses a border belongs to the section that holds its
middle byte, of two middle bytes the first.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F

from strata.llm.texts import groups

#: How texts are split before byte pairs are merged, as the public rank files expect.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space that is too long for the pattern matcher's stack.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{100000,}")


@functools.cache
def load_encoding(ranks_file: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file, and each token's length in bytes."""
    pairs = [line.split() for line in Path(ranks_file).read_bytes().splitlines() if line]
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding(Path(ranks_file).stem, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The text's token ids.  Very long white space is handed over as the one piece that the pattern makes of it:
    all of it at the end of a text, else all but its last character."""
    parts, done = [], 0
    for space in _LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        parts += [encoding.encode_to_numpy(text[done:space.start()], disallowed_special=()),
                  np.array(encoding._encode_single_piece(text[space.start():end]), np.uint32)]
        done = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[done:], disallowed_special=())]).astype(np.int64)


def attribute_tokens(lengths: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """How many tokens of these byte lengths belong to each section, by the sections' end positions."""
    ends = np.cumsum(lengths)
    middles = (2 * ends - lengths - 1) // 2
    return np.bincount(np.searchsorted(section_ends, middles, "right"), minlength=len(section_ends))


def count_section_tokens(documents: DataFrame, ranks_file: str, fields: tuple[str, ...] = ("text",), id: str = "doc_id", separator: str = "\n") -> DataFrame:
    """One row per input row: id, n_tokens, field_tokens and section_tokens.

    The document is its ``fields`` joined by ``separator``, which also ends each
    section, so by default sections are lines; a separator belongs to what it
    ends.  ``field_tokens`` and ``section_tokens`` each add up to ``n_tokens``.
    A null field counts as empty; an empty document has no tokens and one empty
    section.  Repeated rows are counted alike, an empty table gives an empty
    result, and other columns are ignored.  A text of any length is encoded whole.
    """
    n_fields, mark = len(fields), separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, token_lengths = load_encoding(ranks_file)
        for batch in groups(batches, f"f{n_fields - 1}"):
            totals, by_field, by_section = [], [], []
            for parts in zip(*(batch.column(f"f{k}").to_pylist() for k in range(n_fields))):
                parts = [x or "" for x in parts]
                whole = separator.join(parts)
                raw = whole.encode()
                lengths = token_lengths[encode(encoding, whole)]
                sections = np.cumsum([len(x) + len(mark) for x in raw.split(mark)])
                borders = np.cumsum([len(x.encode()) + len(mark) for x in parts])
                totals.append(len(lengths))
                by_field.append(attribute_tokens(lengths, borders))
                by_section.append(attribute_tokens(lengths, sections))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(totals, pa.int64()), pa.array(by_field, pa.list_(pa.int64())),
                                              pa.array(by_section, pa.list_(pa.int64()))], ["id", "n_tokens", "field_tokens", "section_tokens"])

    chosen = documents.select(F.col(id).alias("id"), *[F.col(f).cast("string").alias(f"f{k}") for k, f in enumerate(fields)])
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"id {kind}, n_tokens long, field_tokens array<long>, section_tokens array<long>").withColumnRenamed("id", id)
