"""Chat formatting of conversations that come in many layouts.

A record's layout is known by its fingerprint, a hash of its nested field paths.
The fingerprint selects a declarative mapping, which turns the record into turns
of ``role`` and ``text``.  The turns are written with a template that marks each
turn; control strings inside a text are escaped so that none can pass for a
mark, and reading the output back gives every text unchanged.

A null text counts as empty and a null role as the empty role.  Repeated turns
stay, in order of turn, role and text.  A record of unknown layout has null
turns, so that nothing is dropped unseen; a conversation without turns formats
to the empty text.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnibus.llm.words import with_python

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that this template or other common ones give a meaning.
CONTROL = [START, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>"]
_PLAIN = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROL))
_TURN = re.compile(rf"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL)
TURNS = "array<struct<role:string,text:string>>"


def field_paths(record: object, path: str = "") -> set[str]:
    """Paths of all fields in a nested record; list items share the path of their list."""
    if isinstance(record, dict):
        return {p for key, value in record.items() for p in field_paths(value, f"{path}.{key}" if path else key)}
    if isinstance(record, list):
        return {p for value in record for p in field_paths(value, f"{path}[]")} or {f"{path}[]"}
    return {path}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


#: Field paths of a layout, and where its turns are: a list with the fields of role and text,
#: or for each role the fields whose texts, joined by a blank line, make its turn.
LAYOUTS: list[tuple[set[str], dict]] = [
    ({"messages[].role", "messages[].content"}, {"list": "messages", "role": "role", "text": "content"}),
    ({"messages[]"}, {"list": "messages", "role": "role", "text": "content"}),
    ({"conversations[].from", "conversations[].value"}, {"list": "conversations", "role": "from", "text": "value"}),
    ({"instruction", "input", "output"}, {"user": ["instruction", "input"], "assistant": ["output"]}),
    ({"instruction", "output"}, {"user": ["instruction"], "assistant": ["output"]}),
    ({"prompt", "completion"}, {"user": ["prompt"], "assistant": ["completion"]}),
    ({"system", "prompt", "response"}, {"system": ["system"], "user": ["prompt"], "assistant": ["response"]}),
]
MAPPINGS = {fingerprint(paths): mapping for paths, mapping in LAYOUTS}
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def canonical_turns(record: dict) -> list[tuple[str, str]] | None:
    """A record's turns as role and text, or None if its layout is unknown."""
    mapping = MAPPINGS.get(fingerprint(field_paths(record)))
    if mapping is None:
        return None
    if "list" in mapping:
        turns = ((turn.get(mapping["role"]) or "", turn.get(mapping["text"]) or "") for turn in record[mapping["list"]])
        return [(ROLES.get(role, role), text) for role, text in turns]
    return [(role, "\n\n".join(record[f] for f in fields if record[f])) for role, fields in mapping.items()]


def escape(text: str) -> str:
    """``text`` with a backslash more inside everything that reads like a control string."""
    return _PLAIN.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    return _PLAIN.sub(lambda m: m[0].replace("\\", "", 1), text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and where in it the assistant's texts are: the loss mask."""
    out, mask, length = [], [], 0
    for role, text in turns:
        head, body = f"{START}{quote(role, safe='')}\n", escape(text)
        if role == "assistant":
            mask.append((length + len(head), length + len(head) + len(body)))
        out += [head, body, END, "\n"]
        length += len(head) + len(body) + len(END) + 1
    return "".join(out), mask


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, as they were."""
    return [(unquote(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def gather(turns: DataFrame) -> DataFrame:
    """Rows of ``conv_id``, ``turn``, ``role``, ``text`` as one JSON ``record`` a conversation."""
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    messages = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("content")))
    record = F.to_json(F.struct(messages.alias("messages")), {"ignoreNullFields": "false"})
    return turns.groupBy("conv_id").agg(record.alias("record"))


def format_records(records: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and its ``loss_mask`` for JSON records of any known layout."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            done = []
            for record in part.column(1).to_pylist():
                turns = canonical_turns(json.loads(record)) if record else None
                done.append(format_turns(turns) if turns is not None else (None, None))
            masks = [None if m is None else [{"start": a, "end": b} for a, b in m] for _, m in done]
            spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            columns = [part.column(0), pa.array([f for f, _ in done], pa.string()), pa.array(masks, spans)]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "formatted", "loss_mask"])

    schema = "conv_id long, formatted string, loss_mask array<struct<start:int,end:int>>"
    return with_python(records.select(F.col("conv_id").cast("long"), "record")).mapInArrow(batches, schema)


def digest_formatted(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold when read back: digests of their turns and of the text under the mask."""
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            for conv_id, text, mask in zip(*(column.to_pylist() for column in part.columns)):
                turns = parse_turns(text or "")
                loss = "".join(unescape(text[span["start"] : span["end"]]) for span in mask or [])
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                digests = [hashlib.sha256(t.encode()).hexdigest() for t in (whole, loss)]
                rows.append((conv_id, len(turns), digests[0], len(loss), digests[1], len(text or "")))
            names = [field.split()[0] for field in schema.split(", ")]
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return with_python(formatted.select("conv_id", "formatted", "loss_mask")).mapInArrow(batches, schema)
