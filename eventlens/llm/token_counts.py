"""Count the tokens of texts under a SentencePiece vocabulary without encoding every word.

A vocabulary whose pieces never run from one word into the next can be applied word by word. Most words of a text
are pieces themselves. Which of them really come out as one token is proved once, offline, by encoding every piece
of the vocabulary. Tasks look words up in this table and leave only the others to the library, each once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from eventlens.session import ship_package
from eventlens.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096

#: How vocabularies write a blank.
BLANK = "▁"
#: A word with the blanks before it.
WORD = re.compile(" +[^ ]*")
#: Characters of text whose words are looked up together.
BLOCK_CHARS = 1 << 21
#: Merged words that a task remembers, and the length of the longest of them.
REMEMBERED_WORDS, REMEMBERED_CHARS = 500_000, 64


def whole_tokens(model: bytes) -> set[str]:
    """The words, with a blank before them, that the vocabulary encodes as one token.

    Raises ValueError for vocabularies that cannot be applied word by word: those with a piece that runs into the
    next word, and those that change the text before they encode it.
    """
    spec = sentencepiece_model_pb2.ModelProto.FromString(model).normalizer_spec
    if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
        raise ValueError("The vocabulary changes texts before it encodes them.")
    encoder = SentencePieceProcessor(model_proto=model)
    special = (encoder.is_byte, encoder.is_control, encoder.is_unknown, encoder.is_unused)
    pieces = [encoder.id_to_piece(k).replace(BLANK, " ") for k in range(encoder.get_piece_size())
              if not any(kind(k) for kind in special)]
    if any(" " in piece.lstrip(" ") for piece in pieces):
        raise ValueError("The vocabulary has pieces that run from one word into the next.")
    words = [piece for piece in pieces if piece.startswith(" ") and piece != " "]
    # the library puts a blank before each text by itself
    found = {word for word, ids in zip(words, encoder.encode([word[1:] for word in words], num_threads=1)) if len(ids) == 1}
    # a blank at the end of a text has no word to join
    return found | {" "} if len(encoder.encode("a ")) == len(encoder.encode("a")) + 1 else found


def token_count(spark: SparkSession, text: Column | str, model_path: str) -> Column:
    """The number of tokens in a text column, as the library gives it, without begin or end tokens.

    Null and empty texts have none. Strings of special tokens inside a text count as ordinary text. The model file
    is read where this is called, and sent to the tasks.
    """
    ship_package(spark)
    with open(model_path, "rb") as file:
        model = file.read()
    # both are of the size of the vocabulary, whatever the size of the corpus
    shared = spark.sparkContext.broadcast((model, whole_tokens(model)))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, whole = shared.value
        encoder, known = SentencePieceProcessor(model_proto=model), dict.fromkeys(whole, 1)
        for texts in batches:
            counts, first = np.zeros(len(texts), np.int64), 0
            for last in _block_ends(texts):
                words = [WORD.findall(" " + t.replace(BLANK, " ")) if t else [] for t in texts.iloc[first:last]]
                new = list(set().union(*words) - known.keys())
                merged = dict(zip(new, map(len, encoder.encode([word[1:] for word in new], num_threads=1))))
                known.update(merged)
                counts[first:last] = [sum(map(known.__getitem__, found)) for found in words]
                first = last
                for word in merged:
                    if len(word) > REMEMBERED_CHARS:
                        del known[word]
                if len(known) > len(whole) + REMEMBERED_WORDS:
                    known = dict.fromkeys(whole, 1)
            yield pd.Series(counts)

    return count(text)


def _block_ends(texts: pd.Series) -> Iterator[int]:
    """Where to cut a series so that each block has about ``BLOCK_CHARS`` characters, or one longer text."""
    total = 0
    for k, text in enumerate(texts, 1):
        total += len(text or "")
        if total >= BLOCK_CHARS or k == len(texts):
            yield k
            total = 0


def document_tokens(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more tokens than a training sequence holds.

    Null texts count as empty. Rows with repeated or null ids are returned as they are.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(spark, "text", model_path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
