"""Token counts of whole documents for a SentencePiece BPE model, without keeping ids.

No piece of such a model crosses from a letter into a following space, so a text's tokens are
those of its pre-tokens: runs of spaces with the characters after them. Each task finds the
distinct pre-tokens of a block of documents, counts the pieces of each once, joins the counts
to the documents' pre-token frequencies and sums. Counts stay for the task's next blocks in a
table of bounded size. The join is made block by block because dealing out every document's
pre-tokens by word would move more bytes than the corpus has.

Defined results: NULL and empty texts have 0 bytes and 0 tokens; repeated rows are counted
each; an empty table gives an empty one. Models that squeeze spaces or have pieces across
spaces are counted over whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.blocks import by_bytes

PRE_TOKEN = re.compile("[ ▁]+[^ ▁]*")
#: Pre-tokens whose counts a task keeps between blocks.
KEPT = 500_000


def splits_at_spaces(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether spaces are kept, one is put in front, and no piece has one after a letter."""
    kept = "".join(model.encode(" a  ", out_type=str)) == "▁▁a▁▁"
    return kept and not any(re.search("[^▁]▁", model.id_to_piece(i)) for i in range(model.get_piece_size()))


def _counts(model: sentencepiece.SentencePieceProcessor, tokens: list[str]) -> Iterator[int]:
    """Pieces of each pre-token; the model puts back the space in front."""
    last = len(model.encode("a ")) - len(model.encode("a"))
    for token, ids in zip(tokens, model.encode([t[1:] for t in tokens], num_threads=1)):
        yield len(ids) if len(token) > 1 else last


def _counted(proto: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        split = splits_at_spaces(model)
        known: dict[str, int] = {}
        for batch in by_bytes(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            if split:
                parts = [PRE_TOKEN.findall(" " + t) if t else [] for t in texts]
                new = list(set().union(*parts).difference(known))
                known.update(zip(new, _counts(model, new)))
                totals = [sum(map(known.__getitem__, p)) for p in parts]
                if len(known) > KEPT:
                    known = {}
            else:
                totals = [len(ids) for ids in model.encode(texts, num_threads=1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(totals, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    return run


def count_tokens(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for each row; ``model`` is the model file's path."""
    with open(model, "rb") as file:
        proto = file.read()
    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(_counted(proto), f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
