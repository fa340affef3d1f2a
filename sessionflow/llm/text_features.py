"""Hashed character n-grams of whole texts, and linear models fitted to them on a bounded sample."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 2048


def ngram_profile(text: str | None, table: bytes, size: int = SIZE) -> np.ndarray:
    """Unit-length vector of the square roots of hashed 1- to 3-gram counts; all zero for an empty text.

    `table` first maps each UTF-8 byte of the text to the symbol that stands for it.
    """
    symbols = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(table), np.uint8).astype(np.uint32)
    counts = np.zeros(size)
    hashed = np.zeros(len(symbols), np.uint32)
    for n in range(min(3, len(symbols))):
        hashed = (hashed[: len(symbols) - n] * np.uint32(257) + symbols[n:] + np.uint32(1)).astype(np.uint32)
        counts += np.bincount((hashed * np.uint32(2654435761)) >> np.uint32(32 - int(size).bit_length() + 1),
                              minlength=size)
    profile = np.sqrt(counts)
    return (profile / max(1e-9, np.linalg.norm(profile))).astype(np.float32)


def fit_on_sample(documents: DataFrame, picked: DataFrame, profile: Callable[[str | None], np.ndarray],
                  fit: Callable[[list, np.ndarray], object]) -> object:
    """Fit a model to the profiles of the picked documents; None if there are none.

    `picked` has one row per doc_id with its label, and a bounded number of rows. Of rows that share a doc_id, one text
    is learned from. One task fits the model, so only the model comes back.
    """
    def profiles_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            profiles = [profile(t.as_py()).astype(np.float32).tobytes() for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("label"), pa.array(profiles, pa.binary())],
                                             names=["label", "profile"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(((r["label"], r["profile"]) for b in batches for r in b.to_pylist()))
        if rows:
            profiles = np.frombuffer(b"".join(p for _, p in rows), np.float32).reshape(len(rows), -1)
            model = pickle.dumps(fit([label for label, _ in rows], profiles))
            yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], names=["model"])
    label = picked.schema["label"].dataType.simpleString()
    texts = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").groupBy("doc_id", "label").agg(
        F.min("text").alias("text"))
    models = texts.select("label", "text").mapInArrow(profiles_of, f"label {label}, profile binary").repartition(
        1).mapInArrow(fitted, "model binary").collect()
    return pickle.loads(models[0].model) if models else None


def in_training_part(doc_id: Column) -> Column:
    """Four fifths of all documents by a checksum of their id; the rest is held out for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 != 0, F.lit(False))


def add_predictions(documents: DataFrame, predict: Callable[[list], list[list]], columns: str) -> DataFrame:
    """doc_id with the columns that `predict` returns for each batch of texts, in the order of `columns`."""
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {columns}"
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = [{"string": pa.string(), "double": pa.float64()}[c.split()[1]] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = predict(b.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), *(pa.array(v, k) for v, k in zip(found, kinds, strict=True))], names=names)
    return documents.select("doc_id", "text").mapInArrow(run, schema)
