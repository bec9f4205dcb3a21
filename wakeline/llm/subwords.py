"""SentencePiece encoding and decoding, with multiple distinct random segmentations per text.

Training on sampled segmentations is subword regularisation (Kudo, 2018). Samples are drawn without replacement
(``gumbel_search``), and each comes with its inclusion probability to allow unbiased estimates.
Texts are not normalised, so the round trip is lossless.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.arrays import from_lists, to_list_array
from wakeline.llm.columns import valid_text
from wakeline.llm.gumbel_search import GumbelSearch
from wakeline.llm.lattice import LatticeBuilder, Vocabulary
from wakeline.llm.texts import Texts, iter_chunks

_DEFAULT_MODEL = "piece_bpe_32k.model"
_SAMPLE_SCHEMA = "doc_id long, sample int, ids array<int>, n_tokens int, log_prob double, log_inclusion double, round_trip boolean"


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Load a model from any Spark-readable path, or by default from the local directory in ``TOKENIZER_DIR``."""
    if path is None:
        if not (folder := os.environ.get("TOKENIZER_DIR")):
            raise ValueError(
                f"Give the path of a model, or set TOKENIZER_DIR to a folder that holds {_DEFAULT_MODEL}."
            )
        with open(os.path.join(folder, _DEFAULT_MODEL), "rb") as file:
            return Vocabulary.load(file.read())
    return Vocabulary.load(
        bytes(spark.read.format("binaryFile").load(str(path)).first()["content"])
    )


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = 2,
    alpha: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Draw ``samples`` segmentations per document, or all of them if there are fewer. Requires no shuffle.

    Each sample is a row with ``doc_id``, ``sample`` (zero-based draw order), ``ids``, ``n_tokens``, ``log_prob``
    (over all segmentations), ``log_inclusion`` (log inclusion probability) and ``round_trip`` (whether the ids
    decode to the text). A larger ``alpha``, up to 1, puts more weight on the most likely segmentation.

    Sampling is deterministic given ``doc_id``, ``seed`` and the text, so retries, repartitioning and duplicate rows
    give the same samples; a null id is treated like any other key. An empty or null text yields one sample with no
    ids. The lattice covers the whole text, regardless of length. A run in which tokens can span every position, such
    as a run of spaces, still takes linear time, but costs tens of microseconds per byte.
    """
    if samples < 1 or not 0 <= alpha <= 1:
        raise ValueError("samples must be at least 1, and alpha between 0 and 1.")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = LatticeBuilder(vocabulary, alpha)
        for batch in iter_chunks(batches, max_bytes=1 << 19, max_rows=1024):
            texts = Texts.of(batch["text"])
            lattice = builder.build(texts)
            search = GumbelSearch(
                lattice, texts.offsets, batch["seed"].to_numpy().view(np.uint64)
            )
            for sample_idx, paths in enumerate(list(search.best_paths(samples))):
                ids = lattice.piece.take(paths.edges)
                offsets = np.append(paths.offsets[paths.rows], len(paths.edges))
                decoded = vocabulary.spell(ids, offsets).to_arrow()
                columns = {
                    "doc_id": batch["doc_id"].take(paths.rows),
                    "sample": np.full(len(paths.rows), sample_idx, np.int32),
                    "ids": to_list_array(ids, offsets),
                    "n_tokens": np.diff(offsets).astype(np.int32),
                    "log_prob": paths.log_probs,
                    "log_inclusion": search.log_inclusion(paths),
                    "round_trip": pc.equal(decoded, texts.to_arrow().take(paths.rows)),
                }
                yield pa.record_batch(columns)

    text = valid_text()
    if vocabulary.adds_space:
        text = F.when(text != "", F.concat(F.lit(" "), text)).otherwise("")
    doc_id = F.col("doc_id").cast("long")
    seeded_docs = docs.select(
        doc_id, F.xxhash64(doc_id, F.lit(seed)).alias("seed"), text.alias("text")
    )
    return seeded_docs.mapInArrow(encode, _SAMPLE_SCHEMA)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text.

    A null array returns null. Control, null and out-of-vocabulary ids are skipped, and byte tokens that form
    invalid UTF-8 are replaced with U+FFFD.
    """
    prefix = " " if vocabulary.adds_space else ""

    @F.arrow_udf("string")
    def decode_ids(column: pa.Array) -> pa.Array:
        byte_strings = vocabulary.spell(*from_lists(column)).to_arrow().to_pylist()
        texts = [
            raw.decode(errors="replace").removeprefix(prefix) for raw in byte_strings
        ]
        return pa.array(
            texts, pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False)
        )

    return decode_ids(
        F.filter(ids, lambda token_id: token_id.between(0, len(vocabulary.scores) - 1))
    )
