"""Normalize prompt, instruction and message records with different layouts into canonical turns.

A record's schema fingerprint is the hash of its set of nested field paths, such as ``messages[].role``. It selects a
layout, which declares the paths that hold the turns. Each task resolves the layout once per fingerprint and caches it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from frostline.llm.batches import slice_batches

# Aliases that public datasets use for the standard roles.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

_TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "position": pa.int64(),
        "step": pa.int32(),
        "role": pa.string(),
        "text": pa.string(),
        "layout": pa.string(),
        "fingerprint": pa.string(),
    }
)


@dataclass(frozen=True)
class TurnRule:
    """Extracts one turn from a record, or one per item of the list at ``each``, with other paths relative to the item.

    The turn's text is the values at the ``text`` paths joined by blank lines. Its role is ``role``, or is read from
    ``role_from`` and mapped through ``aliases``. An ``optional`` turn is skipped if its text is empty.
    """

    text: tuple[str, ...]
    role: str = ""
    role_from: str = ""
    aliases: Mapping[str, str] | None = None
    each: str = ""
    optional: bool = False

    def turns(self, record: object) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn that the rule extracts from a record."""
        for item in _values_at(record, self.each) if self.each else [record]:
            role = _text_at(item, [self.role_from]) if self.role_from else self.role
            text = _text_at(item, self.text)
            if text or not self.optional:
                yield (self.aliases or {}).get(role, role), text


@dataclass(frozen=True)
class RecordLayout:
    """Extraction rules for records that contain all of ``paths``; extra fields don't affect matching."""

    name: str
    paths: tuple[str, ...]
    rules: tuple[TurnRule, ...]


_SYSTEM_PROMPT_RULE = TurnRule(("system", "system_prompt"), "system", optional=True)


def _single_turn_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> RecordLayout:
    return RecordLayout(
        name,
        (prompt_paths[0], response_path),
        (
            _SYSTEM_PROMPT_RULE,
            TurnRule(prompt_paths, "user"),
            TurnRule((response_path,), "assistant"),
        ),
    )


def _multi_turn_layout(
    name: str, list_path: str, role_path: str, *text_paths: str
) -> RecordLayout:
    rule = TurnRule(
        text_paths, role_from=role_path, aliases=ROLE_ALIASES, each=list_path
    )
    return RecordLayout(
        name,
        (f"{list_path}.{role_path}", f"{list_path}.{text_paths[0]}"),
        (_SYSTEM_PROMPT_RULE, rule),
    )


# Order matters: the first layout that matches a record is used.
LAYOUTS = (
    _multi_turn_layout("messages", "messages[]", "role", "content", "content[].text"),
    _multi_turn_layout("speakers", "conversations[]", "from", "value"),
    _multi_turn_layout("parts", "contents[]", "role", "parts[].text"),
    _single_turn_layout("instruction_output", ("instruction", "input"), "output"),
    _single_turn_layout("instruction_response", ("instruction", "context"), "response"),
    _single_turn_layout("prompt_completion", ("prompt",), "completion"),
    _single_turn_layout("prompt_response", ("prompt",), "response"),
    _single_turn_layout("question_answer", ("question",), "answer"),
    RecordLayout("turn", ("role", "text"), (TurnRule(("text",), role_from="role"),)),
    RecordLayout(
        "message",
        ("role", "content"),
        (TurnRule(("content", "content[].text"), role_from="role"),),
    ),
)


def normalize_turns(
    records: DataFrame,
    layouts: Sequence[RecordLayout] = LAYOUTS,
    pinned: Mapping[str, RecordLayout] | None = None,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``position`` and ``record`` (JSON text) into one row per turn.

    A conversation consists of one or more records, ordered by ``position``. Each turn has ``conv_id``, ``position``,
    ``step`` (its index in the record), ``role``, ``text``, and the record's ``layout`` and ``fingerprint``. ``pinned``
    maps fingerprints to layouts, overriding automatic detection.

    A null or missing role or text becomes an empty string. A record that is null, is invalid JSON, matches no layout
    or has no turns produces one row with a null ``step``, so that it can be counted by fingerprint. Null ids, null
    positions and duplicate rows are kept, empty input produces empty output, and other columns are ignored.
    """

    def extract_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout_cache: dict[str, RecordLayout | None] = dict(pinned or {})
        for batch in slice_batches(batches, "record"):
            rows = []
            for conv_id, position, record_json in zip(*batch.to_pydict().values()):
                record = _parse_record(record_json)
                paths = field_paths(record)
                fingerprint = schema_fingerprint(paths)
                if fingerprint not in layout_cache:
                    layout_cache[fingerprint] = next(
                        (
                            layout
                            for layout in layouts
                            if paths.issuperset(layout.paths)
                        ),
                        None,
                    )
                layout = layout_cache[fingerprint]
                turns = (
                    [turn for rule in layout.rules for turn in rule.turns(record)]
                    if layout
                    else []
                )
                indexed_turns = list(enumerate(turns)) or [(None, (None, None))]
                rows += [
                    (
                        conv_id,
                        position,
                        step,
                        *turn,
                        layout and layout.name,
                        fingerprint,
                    )
                    for step, turn in indexed_turns
                ]
            yield pa.record_batch(list(map(list, zip(*rows))), schema=_TURN_SCHEMA)

    typed_records = records.selectExpr(
        "bigint(conv_id)", "bigint(position)", "string(record)"
    )
    return typed_records.mapInArrow(extract_turns, from_arrow_schema(_TURN_SCHEMA))


def field_paths(record: object) -> set[str]:
    """Return the path of every field in a record, at any depth. List items share the path ``list[]``."""
    paths, stack = set(), [("", record)]
    while stack:
        path, value = stack.pop()
        paths.add(path)
        if isinstance(value, dict):
            stack += [
                (f"{path}.{name}" if path else name, child)
                for name, child in value.items()
            ]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]
    return paths - {""}


def schema_fingerprint(paths: set[str]) -> str:
    """Hash a set of field paths. The result is independent of field order and values."""
    return xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())


def _parse_record(record_json: str | None) -> object:
    """Parse JSON, returning None on failure. Numbers are kept verbatim as strings, since they are only used as text."""
    try:
        return json.loads(
            record_json or "null", parse_int=str, parse_float=str, parse_constant=str
        )
    except (ValueError, RecursionError):
        return None


def _values_at(record: object, path: str) -> list:
    values = [record]
    for segment in path.split("."):
        name = segment.removesuffix("[]")
        values = [
            value[name] for value in values if isinstance(value, dict) and name in value
        ]
        if name != segment:
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
    return values


def _text_at(record: object, paths: Sequence[str]) -> str:
    values = [value for path in paths for value in _values_at(record, path)]
    texts = [
        json.dumps(value) if isinstance(value, bool) else value for value in values
    ]
    # Replace unpaired surrogates, which JSON allows but UTF-8 can't encode.
    return (
        "\n\n".join(text for text in texts if text and isinstance(text, str))
        .encode(errors="replace")
        .decode()
    )
