"""Token counts of texts for a SentencePiece vocabulary, without making token ids per document.

No piece of such a vocabulary has a space mark behind another character, so pieces never cross the
border in front of a space and a text's count is the sum over its pre-tokens. Every distinct
pre-token is counted once per worker; documents only look up and add.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE_MARK = "▁"
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 64
# A pre-token behind its first space: more spaces and other characters, or the spaces at the end.
SPACED = re.compile(" ( *[^ ]+| *$)")


class _Counts(dict):
    """Number of pieces per pre-token (without its leading space); counts and keeps what is missing."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor) -> None:
        super().__init__({"": 1})
        self.model = model

    def __missing__(self, word: str) -> int:
        count = len(self.model.encode(word))
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
                self[""] = 1
            self[word] = count
        return count


@lru_cache(maxsize=2)
def _counts(model_file: bytes) -> _Counts:
    model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
    crossing = next((p for i in range(model.get_piece_size()) if SPACE_MARK in (p := model.id_to_piece(i)).lstrip(SPACE_MARK)), None)
    if crossing:
        raise ValueError(f"the vocabulary has a piece that crosses a space: {crossing!r}")
    return _Counts(model)


def count_pieces(text: str, counts: _Counts) -> int:
    """Number of pieces of `text`; an empty text has none."""
    if not text:
        return 0
    text = text.replace(SPACE_MARK, " ")
    if "  " in text or text[0] == " " or text[-1] == " ":
        words = SPACED.findall(" " + text)
    else:
        words = text.split(" ")
    return sum(map(counts.__getitem__, words))


def token_counts(docs: DataFrame, model_file: bytes, limit: int = 4096, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens of every text: `doc_id, n_bytes, n_tokens, over_limit`.

    Counts are those of the SentencePiece library without begin and end tokens. A null text counts
    as empty and has no tokens; repeated rows stay repeated.
    """

    def count(batches):
        counts = _counts(model_file)
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column("text")]
            tokens = [count_pieces(text, counts) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
