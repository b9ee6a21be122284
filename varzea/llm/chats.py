"""Chat formatting: conversations as training text with a loss mask.

A turn becomes a header, its text and a footer::

    [INST]user
    How do rivers rise?[/INST]<s>assistant
    Rain upstream.</s>

Texts may hold these control strings themselves. A backslash inside breaks
them (``[\\INST]``), and one more is added where backslashes already stand, so
the original text can always be read back.

Assembly is columnar. For a whole block of turns, segment lengths give running
offsets, these give the place of every byte, and headers, texts and footers are
scattered into one buffer that becomes the Arrow column. No string is built
turn by turn.

Turns are dealt by conversation and sorted, then streamed. Memory is bounded
by ``part_bytes``: a conversation longer than that continues in further parts,
which follow each other in order and together are the conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_BYTES = 16_000_000
TRAINED_ROLE = "assistant"

FORMATTED = "conv_id bigint, part int, text string, loss array<struct<start:bigint,length:bigint>>"
READ_BACK = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)

# Control strings split after their first character, where escapes go.
_ESCAPES = ((r"<(\\*)(/?s>)", r"<\\\1\2"), (r"\[(\\*)(/?INST\])", r"[\\\1\2"))
_RESTORES = ((re.compile(r"<\\(\\*/?s>)"), r"<\1"), (re.compile(r"\[\\(\\*/?INST\])"), r"[\1"))
_TURN = re.compile(r"(?:\[INST\]|<s>)([^\n]*)\n(.*?)(?:\[/INST\]|</s>)", re.DOTALL)


def escaped(texts: pa.Array) -> pa.Array:
    for pattern, written in _ESCAPES:
        texts = pc.replace_substring_regex(texts, pattern, written)
    return texts


def unescaped(text: str) -> str:
    for pattern, read in _RESTORES:
        text = pattern.sub(read, text)
    return text


def _role_line(role: str) -> str:
    """A role on one line: the header ends at the first line break."""
    return escaped(pa.array([role.replace("\\", "\\\\").replace("\n", "\\n")]))[0].as_py()


def _role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(line))


def _running(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype="int64")])


def interleaved(columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows, each row's columns one after another, and the
    offset at which each row starts, with the end as last entry."""
    sources = []
    for column in columns:
        column = column.cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], "int64")[column.offset : column.offset + len(column) + 1]
        data = column.buffers()[2]
        sources.append((offsets, np.frombuffer(data, "uint8") if data else np.empty(0, "uint8")))
    lengths = np.stack([np.diff(offsets) for offsets, _ in sources], axis=1)
    places = _running(lengths.ravel())
    out = np.empty(places[-1], "uint8")
    for k, (offsets, data) in enumerate(sources):
        moved = places[k : -1 : len(columns)] - offsets[:-1]
        source = np.arange(offsets[0], offsets[-1])
        out[source + np.repeat(moved, lengths[:, k])] = data[offsets[0] : offsets[-1]]
    return out, places[:: len(columns)]


def assemble(turns: pa.Table, first_part: int = 0) -> pa.RecordBatch:
    """One row per conversation from sorted turns (``conv_id``, ``role``,
    ``text``). The first conversation gets part number ``first_part``."""
    conv = turns["conv_id"].combine_chunks()
    roles = turns["role"].combine_chunks().dictionary_encode()
    names = roles.dictionary.to_pylist()
    trained = np.array([n == TRAINED_ROLE for n in names])[roles.indices.to_numpy()]
    header = pa.array([("<s>" if n == TRAINED_ROLE else "[INST]") + _role_line(n) + "\n" for n in names]).take(roles.indices)
    footer = pa.array(["[/INST]", "</s>"]).take(pa.array(trained.astype("int8")))
    content = escaped(turns["text"].combine_chunks())
    data, turn_bytes = interleaved([header, content, footer])

    ids, known = conv.fill_null(0).to_numpy(zero_copy_only=False), conv.is_valid().to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (known[1:] != known[:-1])]))
    bounds = np.append(first, len(ids))
    text = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(turn_bytes[bounds]), pa.py_buffer(data))

    chars = [pc.utf8_length(x).to_numpy().astype("int64") for x in (header, content, footer)]
    turn_chars = _running(sum(chars))
    in_conversation = turn_chars[:-1] - np.repeat(turn_chars[first], np.diff(bounds))
    spans = pa.StructArray.from_arrays([pa.array((in_conversation + chars[0])[trained]), pa.array(chars[1][trained])], ["start", "length"])
    loss = pa.ListArray.from_arrays(pa.array(_running(trained)[bounds].astype("int32")), spans)
    part = np.zeros(len(first), "int32")
    part[0] = first_part
    return pa.RecordBatch.from_arrays([conv.take(pa.array(first)), pa.array(part), text.cast(pa.string()), loss], ["conv_id", "part", "text", "loss"])


def _last_start(conv: pa.ChunkedArray) -> int:
    """Where the last conversation of sorted turns begins."""
    last = conv[len(conv) - 1]
    same = conv.is_null() if not last.is_valid else pc.fill_null(pc.equal(conv, last), False)
    return pc.index(same, True).as_py()


def format_chats(conversations: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Formatted text and loss spans (in characters) of every conversation.

    Turns are taken in order of ``turn``, ties by role and text; repeated rows
    are separate turns. Null texts and roles are empty, a null turn comes first,
    and rows without ``conv_id`` form one conversation. Only assistant texts
    are under the loss mask."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []  # turns of a conversation that may go on
        current, part = None, 0  # that conversation, and its next part
        for batch in batches:
            if not batch.num_rows:
                continue
            turns = pa.Table.from_batches([batch])
            start = _last_start(turns["conv_id"])
            if current is not None and turns["conv_id"][0].as_py() != current[0]:
                if held:
                    yield assemble(pa.concat_tables(held), part)
                held, part = [], 0
            if start:
                yield assemble(pa.concat_tables([*held, turns.slice(0, start)]), part)
                held, part = [], 0
            current = (turns["conv_id"][start].as_py(),)
            held.append(turns.slice(start))
            if sum(t.nbytes for t in held) > part_bytes:
                yield assemble(pa.concat_tables(held), part)
                held, part = [], part + 1
        if held:
            yield assemble(pa.concat_tables(held), part)

    turns = conversations.select(
        F.col("conv_id").cast("long"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(stream, FORMATTED)


def turns_of(text: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted text, as they were before."""
    return [(_role_of(role), unescaped(content)) for role, content in _TURN.findall(text)]


def read_back(formatted: DataFrame) -> DataFrame:
    """Checksums of every conversation, taken from its formatted text alone.

    ``turns_sha256`` covers role and text of each turn, each followed by a line
    break. ``loss_chars`` and ``loss_sha256`` cover the texts under the mask.
    Reads ``formatted`` as ``format_chats`` returns it: parts of a conversation
    in order, in one partition."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: list | None = None

        def row(done: list) -> tuple:
            conv, turns, all_turns, chars, loss, size = done
            return conv, turns, all_turns.hexdigest(), chars, loss.hexdigest(), size

        for batch in batches:
            rows = []
            for conv, part, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                if part == 0:
                    if state:
                        rows.append(row(state))
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, content in turns_of(text):
                    state[1] += 1
                    state[2].update(f"{role}\n{content}\n".encode())
                for span in spans:
                    trained = unescaped(text[span["start"] : span["start"] + span["length"]])
                    state[3] += len(trained)
                    state[4].update(trained.encode())
                state[5] += len(text)
            yield _checksums(rows)
        if state:
            yield _checksums([row(state)])

    return formatted.mapInArrow(stream, READ_BACK)


def _checksums(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string()}
    kinds |= {"loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
    columns = list(zip(*rows)) or [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], list(kinds))
