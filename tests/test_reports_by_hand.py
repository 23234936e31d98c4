"""Test the reports on small inputs with hand-computed expected rows, one case per rule."""

from datetime import timedelta

from policyloom.operators import answer_audit, history_audit, layers
from tests.builders import day, make_dataframe, make_text, collect_sorted_tuples

HISTORY_SCHEMA = (
    "chunk_key string, record_id string, content_hash string, chunk_index int, chunk string, chunk_length int, "
    "valid_from timestamp, valid_to timestamp, is_current boolean"
)
BRONZE_SCHEMA = "record_id string, content_hash string, content string, ingested_at timestamp, source_path string"
GOLD_SCHEMA = "chunk_key string, record_id string, content_hash string"
HIT_SCHEMA = "question_id bigint, hit_rank int, chunk_key string"
REQUEST_SCHEMA = "question_id bigint, asked_at timestamp"


def chunk(
    record_id: str,
    version: str,
    index: int,
    start: int,
    end: int | None = None,
    word: str = "a",
    **overrides,
) -> tuple:
    """Build a history row valid from day `start` to day `end`. Its key concatenates record ID, version and index."""
    row = {
        "chunk": make_text(word),
        "length": 120,
        "is_current": end is None,
    } | overrides
    validity = day(start), end and day(end), row["is_current"]
    return (
        f"{record_id}{version}{index}",
        record_id,
        version,
        index,
        row["chunk"],
        row["length"],
        *validity,
    )


def make_delivery(
    record_id: str,
    version: str,
    length: int | None = 120,
    arrival: int = 20,
    file: str = "f",
) -> tuple:
    return record_id, version, length and "x" * length, day(arrival), file


def stored(record_id: str, version: str, index: int) -> tuple:
    return f"{record_id}{version}{index}", record_id, version


def test_classifies_citation_validity_at_request_time(spark):
    history = [chunk("a", "x", 0, 2, 4)] * 2 + [
        chunk("a", "x", 0, 3, 5),
        chunk("a", "x", 0, 8, is_current=False),
    ]
    just_after_day_6 = day(6) + timedelta(milliseconds=1999)
    requests = [
        (1, day(1)),
        (2, day(2)),
        (3, day(4)),
        (4, day(5)),
        (5, just_after_day_6),
        (6, day(9)),
    ]
    hits = [(question_id, 1, "ax0") for question_id in (1, 2, 2, 3, 4, 5, 6, 99)] + [
        (6, 2, "lost")
    ]
    input_dfs = (
        make_dataframe(spark, hits, HIT_SCHEMA),
        make_dataframe(spark, requests, REQUEST_SCHEMA),
        make_dataframe(spark, history, HISTORY_SCHEMA),
    )
    report_df = answer_audit.classify_citation_validity(*input_dfs)
    assert collect_sorted_tuples(report_df) == [
        (1, 1, "ax0", "not_yet", None),
        (2, 1, "ax0", "in_force", None),
        (3, 1, "ax0", "in_force", None),
        (4, 1, "ax0", "superseded", 0),
        (5, 1, "ax0", "superseded", 86_401),
        (6, 1, "ax0", "in_force", None),
        (6, 2, "lost", "unknown", None),
    ]


def test_computes_changes_between_versions(spark):
    versions = [
        (1, "p", "aab"),
        (2, "q", "acd"),
        (3, "q", "acd"),
        (4, "r", "dca"),
        (5, "p", "aab"),
        (5, "s", ""),
    ]
    history = [
        chunk("a", v, n, start, word=word)
        for start, v, words in versions
        for n, word in enumerate(words)
    ]
    history += [history[0], chunk("a", "s", 0, 5, chunk=None)]
    assert collect_sorted_tuples(
        history_audit.compute_version_changes(
            make_dataframe(spark, history, HISTORY_SCHEMA)
        )
    ) == [
        ("a", 1, day(1), "p", "first", 2, 0, 0),
        ("a", 2, day(2), "q", "edit", 2, 1, 1),
        ("a", 3, day(3), "q", "repeat", 0, 3, 0),
        ("a", 4, day(4), "r", "same_text", 0, 3, 0),
        ("a", 5, day(5), "p", "revert", 1, 1, 2),
        ("a", 6, day(5), "s", "edit", 0, 0, 2),
    ]


def test_history_audit_detects_each_violation_type(spark):
    invalid_overrides = [
        {"chunk": None},
        {"chunk": "x" * 50, "length": 50},
        {"length": None},
        {"length": 119},
    ]
    history = [
        *(
            chunk("bad", "x", index, 1, **overrides)
            for index, overrides in enumerate(invalid_overrides)
        ),
        *[
            chunk("broken", "x", 1, 1, 2),
            chunk("broken", "y", 0, 2),
            chunk("broken", "y", 2, 2),
        ],
        *[
            chunk("never closed", "x", 0, 1),
            chunk("never closed", "y", 0, 2, 3),
            chunk("never closed", "z", 0, 4),
        ],
        *[chunk("repeated", "x", 0, 1)] * 3,
        *[chunk("same start", "x", 0, 1, 5), chunk("same start", "y", 0, 1)],
        *[
            chunk("sound", "x", 0, 1, 2),
            chunk("sound", "y", 0, 2, 3),
            chunk("sound", "x", 0, 5),
        ],
    ]
    assert collect_sorted_tuples(
        history_audit.audit_history(make_dataframe(spark, history, HISTORY_SCHEMA))
    ) == [
        ("bad", 1, 0, 0, 1, 0, 4, False),
        ("broken", 2, 0, 2, 1, 0, 0, False),
        ("never closed", 3, 2, 0, 2, 0, 0, False),
        ("repeated", 1, 0, 0, 1, 2, 0, False),
        ("same start", 2, 0, 0, 1, 0, 0, True),
        ("sound", 3, 0, 0, 1, 0, 0, True),
    ]


def lagging_layers(spark) -> tuple:
    """Build out-of-sync Bronze, Silver and Gold DataFrames, with each document named after its state."""
    bronze = [
        *[make_delivery("edited", "x", arrival=1), make_delivery("edited", "y", 451)],
        *[
            make_delivery("empty", "x", None),
            make_delivery("new", "x", 51),
            make_delivery("withdrawn", "y", 50),
        ],
        *[
            make_delivery("fine", "z", file="a"),
            make_delivery("fine", "x", file="b"),
            make_delivery("fine", "w", file="b"),
        ],
    ]
    history = [
        chunk(name, "x", 0, 1)
        for name in ("edited", "edited", "fine", "half", "withdrawn")
    ]
    history += [
        chunk("half", "x", 1, 1),
        chunk("half", "x", 2, 1, chunk=None),
        chunk("old", "x", 0, 1, 2),
    ]
    gold = [
        stored(name, "x", 0)
        for name in ("edited", "edited", "fine", "half", "old", "stray", "withdrawn")
    ]
    return (
        make_dataframe(spark, bronze, BRONZE_SCHEMA),
        make_dataframe(spark, history, HISTORY_SCHEMA),
        make_dataframe(spark, gold, GOLD_SCHEMA),
    )


def test_reconciles_layers_per_document(spark):
    index_rows = [
        (f"{name}x0",) for name in ("edited", "fine", "old", "withdrawn", "gone")
    ]
    index_df = make_dataframe(spark, index_rows, "chunk_key string")
    assert collect_sorted_tuples(
        layers.reconcile_layers(*lagging_layers(spark), index_df)
    ) == [
        ("edited", True, 0, 0, 0, False),
        ("empty", False, 0, 0, 0, True),
        ("fine", False, 0, 0, 0, True),
        ("half", False, 1, 0, 1, False),
        ("new", True, 0, 0, 0, False),
        ("old", False, 0, 1, 0, False),
        ("stray", False, 0, 1, 1, False),
        ("withdrawn", True, 0, 0, 0, False),
    ]


def test_estimates_pending_work_for_next_refresh(spark):
    bronze_df, history_df, gold_df = lagging_layers(spark)
    # Four documents change: "edited" and "new" are stale, and the partially loaded "half" is missing a chunk in Gold.
    assert collect_sorted_tuples(
        layers.estimate_pending_work(bronze_df, history_df, gold_df, day(30), [1, 3])
    ) == [
        (1, 4, 3, 3, 2, 2, 4, 4),
        (3, 4, 3, 3, 2, 2, 4, 2),
    ]
    in_sync_dfs = (
        df.filter("record_id = 'fine'") for df in (bronze_df, history_df, gold_df)
    )
    assert collect_sorted_tuples(
        layers.estimate_pending_work(*in_sync_dfs, day(30))
    ) == [(1, 0, 0, 0, 0, 0, 0, 0)]


def test_summarises_usage_per_document(spark):
    history = [
        chunk("a", "x", 0, 1, 2),
        chunk("a", "y", 0, 2, 3),
        chunk("a", "x", 0, 3),
    ]
    history += [chunk("closed", "x", 0, 1, 2), chunk("unread", "x", 0, 1)]
    hits = [
        (1, 1, "ax0"),
        (1, 1, "ax0"),
        (1, 2, "ay0"),
        (2, 3, "ax0"),
        (2, 1, "lost"),
        (99, 1, "closedx0"),
    ]
    requests_df = make_dataframe(
        spark, [(1, day(7)), (2, day(4)), (3, day(9))], REQUEST_SCHEMA
    )
    assert collect_sorted_tuples(
        answer_audit.summarise_document_usage(
            make_dataframe(spark, history, HISTORY_SCHEMA),
            make_dataframe(spark, hits, HIT_SCHEMA),
            requests_df,
        )
    ) == [
        ("a", 3, 1, 2, 2, day(7), True),
        ("closed", 1, 1, 1, 1, None, False),
        ("unread", 0, 0, 0, 0, None, True),
    ]


def test_finds_answers_invalidated_by_next_refresh(spark):
    bronze_df, history_df, _ = lagging_layers(spark)
    served_documents = {
        1: ["fine", "edited", "withdrawn"],
        2: ["fine", "half", "old", "stray"],
        3: ["edited"],
    }
    hits = [
        (question_id, rank, f"{name}x0")
        for question_id, names in served_documents.items()
        for rank, name in enumerate(names, 1)
    ]
    report_df = answer_audit.find_expiring_answers(
        make_dataframe(spark, hits * 2, HIT_SCHEMA), history_df, bronze_df
    )
    assert collect_sorted_tuples(report_df) == [(1, 3, 2, 1, 2), (3, 1, 1, 0, 1)]
