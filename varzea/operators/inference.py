"""Batch inference over prompt records with a caller-supplied text generator.

The generator is built by ``load_generator()`` once per Python worker and
reused for every Arrow batch that worker receives; Spark spreads the prompts
over tasks, so throughput scales with the number of executors (one model copy
each). A failing batch or prompt fills the ``error`` column of its rows
instead of failing the job, so a rerun can pick up only what is missing.

A generator is any object with
``generate(chats, max_new_tokens, temperature, top_p) -> list[str]`` where
each chat is a list of ``{"role": ..., "content": ...}`` turns; it returns
only the newly generated text for each chat.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varzea.sources.files import META_TYPE

_META_FIELDS = [f.name for f in META_TYPE.fields]

# Replies leave the Python workers with flat metadata columns, nested again on
# the JVM side.
_FLAT_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType())]
    + [T.StructField(f"_m_{f.name}", f.dataType) for f in META_TYPE.fields]
    + [
        T.StructField("response_text", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("generated_at", T.TimestampType()),
    ]
)

_GENERATORS: dict = {}


def _generator(key: str, load_generator):
    """This worker's generator for one call of ``generate_batch``; the one of
    an earlier call is let go."""
    if key not in _GENERATORS:
        _GENERATORS.clear()
        _GENERATORS[key] = load_generator()
    return _GENERATORS[key]


def _replies(generate, chats: list) -> tuple[list, list]:
    """Replies and errors of a batch. A failed batch is tried again prompt by
    prompt, so one bad prompt costs only its own reply."""
    try:
        texts = list(generate(chats))
        if len(texts) != len(chats):
            raise ValueError(f"{len(texts)} replies for {len(chats)} prompts")
        return texts, [None] * len(texts)
    except Exception as exc:
        if len(chats) == 1:
            return [None], [f"{type(exc).__name__}: {exc}"]
    one_by_one = [_replies(generate, [chat]) for chat in chats]
    return [t[0] for t, _ in one_by_one], [e[0] for _, e in one_by_one]


def non_empty_prompts(prompts: DataFrame) -> DataFrame:
    """Prompt records whose prompt is non-null and not the empty string."""
    return prompts.filter(F.col("prompt").isNotNull() & (F.col("prompt") != ""))


def generate_batch(
    prompts: DataFrame,
    load_generator,
    max_new_tokens: int = 1024,
    temperature: float = 0.2,
    top_p: float = 0.95,
    batch_size: int = 8,
    partitions: int | None = None,
) -> DataFrame:
    """Replies for every non-empty prompt, as ``(id, meta, response_text,
    error, generated_at)``. ``partitions`` spreads the prompts evenly over
    that many tasks first."""
    src = non_empty_prompts(prompts).select(
        "id", "prompt", *[F.col(f"meta.{m}").alias(f"_m_{m}") for m in _META_FIELDS]
    )
    if partitions:
        src = src.repartition(partitions)

    key = uuid.uuid4().hex

    def run(batches):
        gen = _generator(key, load_generator)
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                part = pdf.iloc[start:start + batch_size]
                chats = [[{"role": "user", "content": p}] for p in part["prompt"]]
                texts, errors = _replies(lambda c: gen.generate(c, max_new_tokens, temperature, top_p), chats)
                now = pd.Timestamp.now(tz="UTC")
                out = {"id": part["id"].values}
                out.update({f"_m_{m}": part[f"_m_{m}"].values for m in _META_FIELDS})
                out.update({"response_text": texts, "error": errors, "generated_at": [now] * len(part)})
                yield pd.DataFrame(out)

    flat = src.mapInPandas(run, _FLAT_SCHEMA)
    meta = F.struct(*[F.col(f"_m_{m}").alias(m) for m in _META_FIELDS])
    return flat.select("id", meta.alias("meta"), "response_text", "error", "generated_at")
