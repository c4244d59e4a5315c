from __future__ import annotations

import json
import random
import shutil
from dataclasses import dataclass, field

import pytest

from shelfwise.jobs.denylist import (
    DamagedDenylistError,
    StoredDenylist,
    load_denylist,
    open_denylist,
)
from shelfwise.operators import denylist
from shelfwise.operators.messages import decode_product_versions
from tests.builders import at, ids, messages, product, raw
from tests.comparison import assert_same_rows, values

DENYLISTED_IDS = ("a", "a", "", "untouched", None)


@dataclass
class ReferenceDenylist:
    """In-memory reference implementation that applies denylist edits sequentially."""

    since: dict = field(default_factory=dict)
    outcomes: list = field(default_factory=list)
    periods: dict = field(default_factory=dict)

    def apply(self, timestamp, command: str, product_id: str | None) -> str:
        if product_id is None or command not in ("ban", "unban"):
            return "ignored"
        if command == "ban":
            if product_id in self.since:
                return "already_banned"
            self.since[product_id] = timestamp
            self.periods.setdefault(product_id, []).append([timestamp, None])
            return "added"
        if product_id not in self.since:
            return "not_found"
        del self.since[product_id]
        self.periods[product_id][-1][1] = timestamp
        return "removed"


@pytest.fixture(scope="module")
def history(spark):
    """Return the initial denylist, edits with many tied timestamps, and the reference result."""
    rng = random.Random(2)
    edits = [
        (
            edit_id,
            at(rng.randrange(40)),
            rng.choice(["ban", "ban", "unban", "unban", "list_banned", "BAN"]),
            rng.choice(["a", "a", "a", "A", " a", "", "b", None]),
        )
        for edit_id in range(150)
    ]
    reference = ReferenceDenylist()
    for product_id in DENYLISTED_IDS:
        reference.apply(None, "ban", product_id)
    for edit_id, *edit in sorted(edits, key=lambda edit: (edit[1], edit[0])):
        reference.outcomes.append(
            (edit_id, edit[2], reference.apply(*edit), len(reference.since))
        )
    return ids(spark, *DENYLISTED_IDS), raw(spark, "denylist_edits", edits), reference


def test_splits_input_into_allowed_and_rejected_rows(spark):
    df = ids(spark, "7", "7", "07", " 7", "8", None)
    banned_df = ids(spark, "7", "7", None)
    assert values(denylist.allowed(df, banned_df), "product_id") == [
        None,
        " 7",
        "07",
        "8",
    ]
    assert values(denylist.rejected(df, banned_df), "product_id") == ["7", "7"]
    assert (
        values(denylist.with_ban_flag(df, banned_df), "banned")
        == [False] * 4 + [True] * 2
    )


def test_apply_edits_matches_reference(history):
    initial_df, edits_df, reference = history
    assert_same_rows(
        denylist.apply_edits(initial_df, edits_df), list(reference.since.items())
    )


def test_edit_outcomes_match_reference(history):
    initial_df, edits_df, reference = history
    assert_same_rows(denylist.edit_outcomes(initial_df, edits_df), reference.outcomes)


def test_counts_views_per_ban_period(spark, history):
    initial_df, edits_df, reference = history
    events = [(at(second), f"user {second % 3}") for second in range(-2, 43)] * 2 + [
        (at(7), None)
    ]
    views = [
        {"product_id": product_id, "event_time": time, "user_id": user}
        for product_id in reference.periods
        for time, user in [*events, (None, "untimed")]
    ]

    def count_views_and_users(start, end) -> tuple[int, int]:
        users = [
            user for time, user in events if (start or at(-9)) <= time < (end or at(99))
        ]
        return len(users), len(set(users) - {None})

    expected = [
        (product_id, period_no, *period, *count_views_and_users(*period))
        for product_id, periods in reference.periods.items()
        for period_no, period in enumerate(periods, start=1)
    ]
    periods_df = denylist.ban_periods(initial_df, edits_df)
    log_df = raw(spark, "request_log", views)
    assert_same_rows(denylist.views_during_bans(periods_df, log_df), expected)


def test_edits_apply_to_persisted_denylist(spark, tmp_path):
    path = str(tmp_path / "denylist")
    StoredDenylist(spark, path).ban(ids(spark, "1", "2"))
    assert_same_rows(
        StoredDenylist(spark, path).ban(ids(spark, "2", "3", "3", None)),
        [("1", "kept", 0), ("2", "already_banned", 1), ("3", "added", 2)],
    )
    assert_same_rows(
        StoredDenylist(spark, path).unban(ids(spark, "1", "9")),
        [
            ("1", "removed", 1),
            ("2", "kept", 0),
            ("3", "kept", 0),
            ("9", "not_found", 1),
        ],
    )
    assert values(load_denylist(spark, path), "product_id") == ["2", "3"]


def test_later_edits_preserve_original_ban_timestamp(spark, tmp_path):
    store = StoredDenylist(spark, str(tmp_path / "denylist"))
    store.apply(raw(spark, "denylist_edits", [(1, at(1), "ban", "a")]))
    store.apply(
        raw(spark, "denylist_edits", [(2, at(2), "ban", "a"), (3, at(3), "ban", "b")])
    )
    assert_same_rows(store.list(), [("a", at(1)), ("b", at(3))])


@pytest.mark.parametrize(
    ("banned", "files"), [([], 1), (["", 'say "я"', *"1234567"], 3)]
)
def test_export_and_load_round_trip(spark, tmp_path, banned, files):
    store = StoredDenylist(spark, str(tmp_path / "denylist"))
    store.reset(ids(spark, *banned))
    store.export(str(tmp_path / "export"), ids_per_file=3)
    parts = [
        json.loads(file.read_bytes()) for file in (tmp_path / "export").glob("part-*")
    ]
    assert len(parts) == files
    assert sorted(
        banned_id for part in parts for banned_id in part["banned_ids"]
    ) == sorted(banned)
    assert values(
        load_denylist(spark, str(tmp_path / "export")), "product_id"
    ) == sorted(banned)


def test_missing_file_loads_as_empty_denylist(spark, tmp_path):
    assert load_denylist(spark, str(tmp_path / "nowhere.json")).isEmpty()


def test_load_deduplicates_ids(spark, tmp_path):
    file = tmp_path / "banned.json"
    file.write_text(
        json.dumps({"comment": "x", "banned_ids": [17, "17", " 17", None]}, indent=2)
    )
    assert values(load_denylist(spark, str(file)), "product_id") == [" 17", "17"]


# Synthetic file contents, deliberately malformed for this test.
@pytest.mark.parametrize(
    "text",
    [
        "",
        '{"banned_ids": ["1"',
        '["1"]',
        "{}",
        '{"banned_ids": null}',
        '{"banned_ids": "1"}',
    ],
)
def test_malformed_file_raises_instead_of_clearing_bans(spark, tmp_path, text):
    (tmp_path / "banned.json").write_text(text)
    with pytest.raises(DamagedDenylistError):
        load_denylist(spark, str(tmp_path / "banned.json"))
    with pytest.raises(DamagedDenylistError):
        open_denylist(spark, str(tmp_path / "banned.json")).ban(ids(spark, "2"))
    assert (tmp_path / "banned.json").read_text() == text


def test_json_edits_preserve_existing_bans_and_keep_file_hand_editable(spark, tmp_path):
    file = tmp_path / "banned.json"
    open_denylist(spark, str(file)).ban(ids(spark, "0"))
    assert json.loads(file.read_text()) == {"banned_ids": ["0"]}
    file.write_text('{"banned_ids": ["1", "2", 1.50, "1.50"]}')
    open_denylist(spark, str(file)).ban(ids(spark, "3"))
    outcome_df = open_denylist(spark, str(file)).unban(ids(spark, "1"))
    assert values(outcome_df.filter("requests > 0"), "status") == ["removed"]
    assert values(load_denylist(spark, str(file)), "product_id") == ["1.50", "2", "3"]
    assert list(tmp_path.iterdir()) == [file]


@pytest.mark.parametrize("name", ["lists", "list.parquet"])
def test_json_directory_and_parquet_table_are_read_only(spark, tmp_path, name):
    path = str(tmp_path / name)
    if name == "lists":
        (tmp_path / name).mkdir()
        (tmp_path / name / "first.json").write_text('{"banned_ids": ["1", "2"]}')
    else:
        ids(spark, "1", "2").write.parquet(path)
    for edit in (open_denylist(spark, path).ban, open_denylist(spark, path).unban):
        with pytest.raises(DamagedDenylistError, match="import these"):
            edit(ids(spark, "2", "3"))
    assert values(load_denylist(spark, path), "product_id") == ["1", "2"]


def test_store_loads_without_oldest_version_but_raises_with_no_versions(
    spark, tmp_path
):
    for product_id in "12":
        StoredDenylist(spark, str(tmp_path)).ban(ids(spark, product_id))
    shutil.rmtree(min((tmp_path / "versions").iterdir()))
    assert values(load_denylist(spark, str(tmp_path)), "product_id") == ["1", "2"]
    shutil.rmtree(tmp_path / "versions")
    with pytest.raises(DamagedDenylistError):
        load_denylist(spark, str(tmp_path))
    with pytest.raises(DamagedDenylistError):
        StoredDenylist(spark, str(tmp_path)).ban(ids(spark, "3"))


def test_load_rejects_incomplete_export(spark, tmp_path):
    store = StoredDenylist(spark, str(tmp_path / "denylist"))
    store.reset(ids(spark, *"123456"))
    store.export(str(tmp_path / "export"), ids_per_file=2)
    missing_part, remaining_part, _ = (tmp_path / "export").glob("part-*")
    missing_part.unlink()
    for path in (remaining_part, tmp_path / "export"):
        with pytest.raises(DamagedDenylistError, match="of the 3 parts"):
            load_denylist(spark, str(path))


def test_rejection_summary_uses_latest_product_name(spark):
    names = [(9, "New"), (1, "Old"), (5, "Old"), (3, None)]
    feed = [
        (second, product("1", name=name, store_id=f"s{second}"))
        for second, name in names
    ]
    versions_df = decode_product_versions(
        messages(spark, [*feed, (0, product("2"))]), ["name", "store_id"]
    )
    summary_df = denylist.rejection_summary(versions_df, ids(spark, "1", "1"))
    assert_same_rows(summary_df, [("1", 4, at(1), at(9), "New", "s9", 2)])
