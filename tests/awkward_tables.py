"""Small synthetic test tables covering ties, nulls, duplicates, boundary values and malformed JSON."""

import hashlib
import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MICROSECOND = timedelta(microseconds=1)
WEEK = timedelta(hours=168)
WORDS = [
    "Leave",
    "leave",
    "hotel",
    "MEAL",
    "cafe\u0301",
    "café",
    "a_b",
    "42",
    "規則",
    "𠀀",
]
WORDS += ["🧳", "%s", "{x}", "\r\n", "\u00a0"]
CATEGORIES = ["leave", "LEAVE", " leave ", "travel", "travel", "", "(none)", None]
IDENTITIES = [
    ("a", None),
    (None, "a"),
    (None, None),
    ("", None),
    ("x||y", "z"),
    ("x", "y||z"),
]
IDENTITIES += [(f"doc_{number}.txt", f"hr/{number}") for number in range(14)]
FILES = ["a.txt", "A.txt", "a.*", "100%_x.md", "", None]

ANSWER_REPLIES = [
    None,
    "",
    "{}",
    "[]",
    "null",
    '{"choices": [{"message": {"content": "Allowed',
    '{"choices": [{"message": {"content": "Allowed"}}]} trailing',
    '{"choices": [{"message": {"content": "**NOT ALLOWED**, see a.txt and 100%_x.md"}}]}',
    '{"choices": [{"message": {"content": "1. not found"}}]}',
    '{"choices": [{"message": {"content": "Not founded on A.txt"}}]}',
    '{"choices": [{"message": {"content": "Allowedé abc"}}]}',
    '{"choices": [{"message": {"content": " "}}]}',
    '{"choices": [{"message": {"content": ""}}], "predictions": ["Allowed"]}',
    '{"choices": [{"message": {"content": null}}]}',
    '{"choices": [{"message": {"content": 7}}]}',
    '{"choices": [{"message": {"content": []}}]}',
    '{"choices": [{"message": {"content": [{"type": "text", "text": 7}, null, {"type": "Text", "text": "x"}]}}]}',
    '{"choices": [{"message": {"content": [{"type": "text", "text": "Condi"}, "x", '
    '{"type": "text", "text": "tional"}]}}]}',
    '{"choices": [{"message": {}}], "predictions": ["Allowed"]}',
    '{"choices": [null], "predictions": ["Allowed"]}',
    '{"choices": "none", "predictions": ["Not found\\nanywhere"]}',
    '{"choices": [], "predictions": [{"content": "", "text": 5, "generated_text": "allowed: a.*"}]}',
    '{"predictions": [{}]}',
    '{"predictions": [null]}',
    '{"predictions": [["Allowed"]]}',
    '{"Predictions": ["Allowed"]}',
]


def build(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    texts = [
        None,
        *(
            _generate_text(rng, length)
            for length in (0, 50, 51, 400, 450, 451, 500, 850, 851, 1300)
        ),
    ]
    texts += ["?" * 120, texts[-1][:900] + "edited"]
    history = _generate_history(rng, texts)
    gold = _generate_gold(rng, history)
    chunk_keys = sorted({row["chunk_key"] for row in history}) + ["unknown"]
    return {
        "landing_files": _generate_landing_files(rng, texts),
        "policy_deliveries": _generate_deliveries(rng, texts),
        "chunk_history": _add_duplicates(rng, history),
        "chunk_embeddings": _add_duplicates(rng, gold),
        "index_entries": _generate_index_entries(rng, gold),
        "embedding_calls": _add_duplicates(
            rng, _generate_embedding_calls(rng, chunk_keys)
        ),
        "ask_requests": _generate_requests(rng),
        "served_hits": _add_duplicates(rng, _generate_served_hits(rng, chunk_keys)),
        "answer_replies": _add_duplicates(rng, _generate_answer_replies(rng)),
        "suite_questions": [
            {
                "question_id": n,
                "question": text,
                "category": rng.choice(CATEGORIES),
                "query_vector": _generate_vector(rng),
            }
            for n, text in enumerate(
                [
                    "???",
                    "",
                    "hotel",
                    "HOTEL",
                    *(_generate_text(rng, 30) for _ in range(16)),
                ]
            )
        ],
        "question_presets": [
            {"preset": "leave allowance", "question": "How much  Leave?"},
            {"preset": "hotel limits", "question": " hotel "},
        ],
        "documents": [
            {"doc_id": 20 - n, "text": text, "source": rng.choice(FILES)}
            for n, text in enumerate(texts * 2)
        ],
        "benchmark": [
            {"item_id": item_id, "text": text} for item_id, text in enumerate(texts)
        ],
        "offline_embeddings": _add_duplicates(
            rng, _generate_offline_gold(_generate_gold(rng, history))
        ),
    }


def write(tables: dict[str, list[dict]], like: str, folder: Path) -> None:
    """Write `tables` to `folder` as Parquet, using the schemas of the matching tables in the `like` directory."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{like}/{name}.parquet").remove_metadata()
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")


def _key(*parts) -> str:
    return hashlib.sha256(
        "||".join(str(part) for part in parts if part is not None).encode()
    ).hexdigest()


def _generate_text(rng: random.Random, length: int) -> str:
    return " ".join(rng.choices(WORDS, k=length))[:length]


def _generate_timestamp(rng: random.Random) -> datetime:
    """Return one of a few fixed timestamps, offset by up to a microsecond, so ties and boundary cases are common."""
    month = rng.choice([3, 7, 7, 8, 10, 11])
    return (
        datetime(2024, month, 1, tzinfo=timezone.utc)
        + rng.choice([0, 0, 0, -1, 1]) * MICROSECOND
    )


def _generate_valid_vector(rng: random.Random) -> list[float]:
    direction_rng = random.Random(rng.randrange(25))
    scale = rng.choice([1, 1, 2, 0.25])
    return [scale * direction_rng.randint(-40, 40) / 64 for _ in range(64)]


def _generate_vector(rng: random.Random) -> list | None:
    valid = _generate_valid_vector(rng)
    invalid = [
        None,
        [],
        valid[:48],
        [0.0] * 64,
        [math.nan, *valid[1:]],
        [None, *valid[1:]],
        [*valid[1:], -math.inf],
    ]
    return rng.choice(invalid) if rng.random() < 0.25 else valid


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _generate_document(rng: random.Random, texts: list) -> dict:
    source_file, path = rng.choice(IDENTITIES[:-2])
    category = rng.choice(CATEGORIES) if rng.random() < 0.5 else "leave"
    return {
        "source_file": source_file,
        "path": path,
        "category": category,
        "content": rng.choice(texts),
    }


def _generate_deliveries(rng: random.Random, texts: list) -> list[dict]:
    rows = []
    for _ in range(80):
        ingested_at = _generate_timestamp(rng)
        revised_at = rng.choice(
            [
                None,
                _generate_timestamp(rng),
                ingested_at - WEEK,
                ingested_at - WEEK - MICROSECOND,
            ]
        )
        document = _generate_document(rng, texts)
        # Give identities with colliding keys distinct source paths, since there is no other tiebreaker.
        source_path = f"{rng.choice('aBé')}/{IDENTITIES.index((document['source_file'], document['path']))}"
        rows.append(
            {
                **document,
                "source_path": source_path,
                "ingested_at": ingested_at,
                "revised_at": revised_at,
            }
        )
    return _add_duplicates(rng, rows)


def _generate_landing_files(rng: random.Random, texts: list) -> list[dict]:
    def generate_record() -> dict:
        extra_fields = [
            {},
            {"revision": 3},
            {"revision": "3b"},
            {"years": 2.5},
            {"Content": 1, "record_id": "mine"},
        ]
        extra_fields += [
            {"steward": {"desk": {"floor": 2}, "site": None}, "steward.site": "x"}
        ]
        extra_fields += [{"tags": [{"a": 1}], "": True}]
        return _generate_document(rng, texts) | rng.choice(extra_fields)

    bodies = [
        "",
        " \r\n\t",
        "\u00a0",
        "[ ]",
        "{}",
        "null",
        "7",
        '"{}"',
        "[{}, 1]",
        "[{}, null]",
        "[[{}]]",
        "<html>",
    ]
    bodies += [
        '{"content": "cut',
        '{"path": "a"} {"path": "b"}',
        '{"path": "a"}]',
        '{"path": "a"}, {"path": "b"}',
    ]
    # Use compact JSON: DuckDB reserializes nested values without spaces, while ingestion keeps them verbatim.
    non_string_record = {
        "source_file": 7,
        "path": True,
        "category": [1, 2],
        "content": texts[5],
    }
    bodies += [json.dumps(non_string_record, separators=(",", ":"))]
    bodies += [json.dumps(generate_record(), indent=2) for _ in range(15)]
    bodies += [
        json.dumps([generate_record(), *[generate_record()] * 2], ensure_ascii=False)
        for _ in range(15)
    ]
    rng.shuffle(bodies)
    names = [
        "export_{}.json",
        "_{}.json",
        ".{}",
        "a b+c {}.json",
        "{}%20[x]*.json",
        "12:00 é{}.json",
        "{}.json.gz",
    ]
    second_batch_at = datetime(2025, 3, 8, tzinfo=timezone.utc)
    return [
        {
            "file_name": names[n % len(names)].format(n),
            "landed_at": second_batch_at - n % 2 * MICROSECOND,
            "body": body,
        }
        for n, body in enumerate(bodies)
    ]


def _generate_history(rng: random.Random, texts: list) -> list[dict]:
    rows = {}
    for _ in range(70):
        source_file, path = rng.choice(IDENTITIES[4:])
        content = rng.choice(texts[3:])
        category = rng.choice(["leave", rng.choice(CATEGORIES)])
        valid_from = _generate_timestamp(rng)
        valid_to = rng.choice([None, _generate_timestamp(rng)])
        version = {
            "record_id": _key(source_file, path),
            "content_hash": _key(content, category),
            "source_file": rng.choice([source_file, None]),
            "path": path,
            "category": category,
            **dict.fromkeys(["ingested_at", "processed_at", "valid_from"], valid_from),
            "valid_to": valid_to,
            "is_current": (valid_to is None) == (rng.random() < 0.85),
        }
        for index, offset in enumerate(range(0, len(content) - 50, 400)):
            chunk = content[offset : offset + 500]
            invalid_chunks = [
                (None, None),
                (None, 99),
                ("short", 5),
                (chunk, None),
                (chunk, 77),
            ]
            chunk, length = rng.choice([(chunk, len(chunk))] * 12 + invalid_chunks)
            key = _key(version["record_id"], version["content_hash"], index)
            if rows and rng.random() < 0.1:
                key, _ = rng.choice(list(rows))
            chunk_fields = {
                "chunk_key": key,
                "chunk_index": index,
                "chunk": chunk,
                "chunk_length": length,
            }
            if rng.random() < 0.92:
                rows[key, valid_from] = version | chunk_fields
    return list(rows.values())


def _generate_gold(rng: random.Random, history: list[dict]) -> list[dict]:
    rows = {}
    for row in history * 2:
        if row["chunk"] and rng.random() < (0.6 if row["is_current"] else 0.1):
            embedded_at = _generate_timestamp(rng)
            model = rng.choice(["enc-v2"] * 4 + ["enc-v1", "ENC-V1"])
            metadata = {
                "chunk_length": len(row["chunk"]),
                "embedding_model": model,
                "embedded_at": embedded_at,
            }
            rows[row["chunk_key"], embedded_at] = (
                row | metadata | {"embedding": _generate_vector(rng)}
            )
    return list(rows.values())


def _generate_offline_gold(gold: list[dict]) -> list[dict]:
    """Return the gold rows with the embedding dimension doubled and most rows assigned to the offline model."""
    return [
        row
        | {"embedding": row["embedding"] and row["embedding"] * 2}
        | {
            "embedding_model": (
                "hash-128" if row["embedding_model"] == "enc-v2" else "crc-128"
            )
        }
        for row in gold
    ]


def _generate_index_entries(rng: random.Random, gold: list[dict]) -> list[dict]:
    entries = {}
    for row in gold:
        if row["embedding"] is not None and rng.random() < 0.8:
            entry = row | rng.choice(
                [{}, {}, {}, {"category": None}, {"chunk_key": _key(rng.random())}]
            )
            entries[entry["chunk_key"]] = entry
    return list(entries.values())


def _generate_embedding_calls(rng: random.Random, chunk_keys: list[str]) -> list[dict]:
    calls = []
    for call_id in range(90):
        request_keys = rng.choices(chunk_keys, k=rng.choice([0, 1, 1, 2, 5]))
        items = [{"embedding": _generate_valid_vector(rng)} for _ in request_keys]
        quoted = [
            {"embedding": [], "embeddings": list(map(str, item["embedding"]))}
            for item in items
        ]
        invalid = rng.choice(
            [
                [1],
                None,
                *({"embedding": values} for values in ([1, None], [True], ["NaN"], [])),
            ]
        )
        payloads = [{"data": items}] * 5 + [
            {"data": [], "predictions": quoted},
            {"data": "x", "predictions": items},
        ]
        payloads += [
            {},
            [],
            {"data": items * 2},
            {"data": [invalid, *items[1:]]},
            {"data": [{"embedding": [0, "1e2"]}]},
        ]
        response = rng.choice([None, '{"data": [', *map(json.dumps, payloads)])
        error = rng.choice([None, None, "", "TIMED OUT", "gateway_timeout", "time-out"])
        metadata = {
            "call_id": call_id,
            "called_at": _generate_timestamp(rng),
            "embedding_model": "enc-v2",
        }
        calls.append(
            metadata
            | {"chunk_keys": request_keys, "response": response, "error_text": error}
        )
    return calls


def _generate_requests(rng: random.Random) -> list[dict]:
    questions = [
        None,
        "",
        " \t\u00a0\u3000\n",
        "\u2003Hotel\u00a0 meal\x85",
        "hotel meal",
        "???",
        "100% {x} %s",
    ]
    return [
        {
            "question_id": question_id,
            "asked_at": _generate_timestamp(rng),
            "question": rng.choice(questions),
            "preset": rng.choice([None, "custom", "hotel limits", "Hotel limits"]),
            "num_results": rng.choice([None, -1, 0, 1, 3, 10, 1000]),
            "query_vector": _generate_vector(rng),
        }
        for question_id in range(60)
    ]


def _generate_served_hits(rng: random.Random, chunk_keys: list[str]) -> list[dict]:
    return [
        {
            "question_id": question_id,
            "hit_rank": rank,
            "chunk": rng.choice(
                [
                    "",
                    _generate_text(rng, 1500),
                    "x\n\n[Source 2]\nsource_file: y",
                    _generate_text(rng, 40),
                ]
            ),
            "source_file": rng.choice(FILES),
            "category": rng.choice(CATEGORIES),
            "chunk_key": rng.choice(chunk_keys),
        }
        for question_id in range(65)
        for rank in rng.sample(range(1, 13), rng.choice([0, 1, 3, 6]))
    ]


def _generate_answer_replies(rng: random.Random) -> list[dict]:
    return [
        {
            "reply_id": reply_id,
            "question_id": rng.randrange(65),
            "replied_at": _generate_timestamp(rng)
            + rng.choice([0, 1, 5]) * timedelta(minutes=1),
            "response": response,
        }
        for reply_id, response in enumerate(ANSWER_REPLIES * 7)
    ]
