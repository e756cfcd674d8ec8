"""Chat records of any known layout as one text with a loss mask.

Data sets lay out chats in their own ways: a list of messages, a prompt and a response, an
instruction with an input and an output. A record's layout is told by the hash of its nested field paths,
which selects a mapping to turns. Mappings are declared in LAYOUTS; a new layout is a new entry there.

In the text, each turn is ``### role: text</turn>`` and a line end. Texts that hold such marks
themselves get backslashes in them, which reading takes away again, so no text can end its turn or start another.

Edge cases: null and missing texts are empty; a null role is the empty role; fields at the top that no layout
knows are ignored; a record of unknown layout, or none, gives null.
"""

from __future__ import annotations

import hashlib
import json
import re

import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

#: List layouts: the list's field, and in it the fields of role and text. Field layouts: role and field(s) of each turn;
#: several fields make one turn, parted by an empty line.
LAYOUTS = {
    "messages": {"list": "messages", "role": "role", "text": "content"},
    "from_value": {"list": "conversations", "role": "from", "text": "value"},
    "dialog": {"list": "dialog", "role": "speaker", "text": "utterance"},
    "prompt_response": {"turns": [("user", ["prompt"]), ("assistant", ["response"])]},
    "prompt_completion": {"turns": [("user", ["prompt"]), ("assistant", ["completion"])]},
    "system_prompt": {"turns": [("system", ["system"]), ("user", ["prompt"]), ("assistant", ["response"])]},
    "instruction": {"turns": [("user", ["instruction"]), ("assistant", ["output"])]},
    "instruction_input": {"turns": [("user", ["instruction", "input"]), ("assistant", ["output"])]},
}
#: Names that layouts use for the roles user and assistant.
ROLES = {"human": "user", "gpt": "assistant"}

TURN = re.compile(r"### ((?:[^:\\]|\\.)*): (.*?)</turn>\n", re.S)


def paths(value, at: str = "") -> set[str]:
    """The nested field paths of a JSON value; list items share one path."""
    if isinstance(value, dict) and value:
        return set().union(*(paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list):
        return {f"{at}[]"}.union(*(paths(v, f"{at}[]") for v in value))
    return {at}


def fingerprint(found: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:16]


def _field_paths(layout: dict) -> list[set[str]]:
    """The sets of paths that a layout's records may have."""
    if "list" in layout:
        items = f"{layout['list']}[]"
        return [{items}, {items, f"{items}.{layout['role']}", f"{items}.{layout['text']}"}]
    return [{f for _, fields in layout["turns"] for f in fields}]


BY_FINGERPRINT = {fingerprint(p): name for name, layout in LAYOUTS.items() for p in _field_paths(layout)}
KNOWN_FIELDS = {re.match(r"\w+", p)[0] for layout in LAYOUTS.values() for found in _field_paths(layout) for p in found}


def turns_of(record: dict) -> tuple[str, list[tuple[str, str]]] | None:
    """The layout's name and the (role, text) turns; None for an unknown layout."""
    record = {k: v for k, v in record.items() if k in KNOWN_FIELDS}
    name = BY_FINGERPRINT.get(fingerprint(paths(record)))
    if name is None:
        return None
    layout = LAYOUTS[name]
    if "list" in layout:
        turns = [(m[layout["role"]] or "", m[layout["text"]] or "") for m in record[layout["list"]]]
    else:
        turns = [(role, "\n\n".join(record[f] or "" for f in fields)) for role, fields in layout["turns"]]
    return name, [(ROLES.get(role, role), text) for role, text in turns]


def escape(text: str) -> str:
    """Put backslashes into the template's marks, and double those that are there."""
    return text.replace("\\", "\\\\").replace("##", "#\\#").replace("</turn>", "<\\/turn>")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S) if "\\" in text else text


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text, and the code-point spans of what the assistant says."""
    parts, spans, size = [], [], 0
    for role, text in turns:
        head, body = f"### {escape(role).replace(':', chr(92) + ':')}: ", escape(text)
        if role == "assistant":
            spans.append((size + len(head), size + len(head) + len(body)))
        parts += [head, body, "</turn>\n"]
        size += len(head) + len(body) + len("</turn>\n")
    return "".join(parts), spans


_SPANS = ArrayType(StructType().add("start", IntegerType()).add("end", IntegerType()))
_TURNS = ArrayType(StructType().add("role", StringType()).add("text", StringType()))


@arrow_udf(StructType().add("layout", StringType()).add("text", StringType()).add("loss", _SPANS))
def formatted(records: pa.Array) -> pa.Array:
    """The layout, text and loss spans of each record, given as JSON."""
    out = []
    for record in records.to_pylist():
        known = turns_of(json.loads(record)) if record else None
        if known:
            text, spans = format_turns(known[1])
            known = {"layout": known[0], "text": text, "loss": [{"start": a, "end": b} for a, b in spans]}
        out.append(known)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return pa.array(out, pa.struct([("layout", pa.string()), ("text", pa.string()), ("loss", pa.list_(span))]))


@arrow_udf(StructType().add("turns", _TURNS).add("loss_text", StringType()))
def read_back(texts: pa.Array, losses: pa.Array) -> pa.Array:
    """The turns of formatted texts, and the text under their loss spans."""
    out = []
    for text, loss in zip(texts.to_pylist(), losses.to_pylist()):
        out.append(None if text is None else {
            "turns": [{"role": unescape(r), "text": unescape(t)} for r, t in TURN.findall(text)],
            "loss_text": "".join(unescape(text[s["start"]:s["end"]]) for s in loss)})
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    return pa.array(out, pa.struct([("turns", pa.list_(turn)), ("loss_text", pa.string())]))
