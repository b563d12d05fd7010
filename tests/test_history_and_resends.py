"""Correction history, rejected lines over several runs, resent chunks and lead-lag; all rows are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tickline.operators.corrections import correct_trades
from tickline.operators.history import as_of
from tickline.operators.lead_lag import lead_lag, midpoint_changes
from tickline.operators.resends import resent_chunks
from tickline.plans import loads
from tickline.plans.jobs import Layout, load_new_submissions, read_followed_up, read_history, record_history, settle_rejected
from tickline.schemas import COMMON_EVENT, CORRECTED_QUOTE, FEED_LINES, KEY, TRADE_PAYLOAD

DAY = date(2025, 6, 2)
NOON = datetime(2025, 6, 2, 12)


def trade(seq: int | None, hour: int | None, price: int):
    arrival = None if hour is None else NOON + timedelta(hours=hour)
    none = Decimal(0)
    return (DAY, "T", "ABC", "ALDER", NOON, seq, arrival, Decimal(price), 1, none, 0, none, 0, "T", "")


def test_history_takes_loads_in_any_order_and_gives_every_past_state(spark, tmp_path):
    # The second load puts a price between two equal ones of the first, so that the later of these is a change after all.
    first = [trade(1, 1, 10), trade(1, 3, 10), trade(2, None, 7), trade(None, 2, 5)]
    second = [trade(1, 2, 11), trade(2, 1, 7), trade(2, 4, 8), trade(2, 4, 9), trade(1, 1, 10)]
    events = [spark.createDataFrame(rows, COMMON_EVENT) for rows in (first, second)]
    found = []
    for name, order in (("forward", (0, 1, 1)), ("backward", (1, 0))):
        layout = Layout(str(tmp_path / name))
        for n in order:
            record_history(spark, events[n], layout)
        found.append(sorted(read_history(spark, layout).collect(), key=str))
    assert found[0] == found[1]

    def hours(moment):
        return moment and (moment - NOON).seconds // 3600

    assert sorted((str(r.event_seq_nb), hours(r.valid_from) or 0, hours(r.valid_to), r.trade_pr) for r in found[0]) == [
        ("1", 1, 2, 10), ("1", 2, 3, 11), ("1", 3, None, 10), ("2", 0, 4, 7), ("2", 4, None, 9), ("None", 2, None, 5)
    ]
    everything, history = events[0].unionByName(events[1]), read_history(spark, layout)
    for hour in range(6):
        moment = NOON + timedelta(hours=hour)
        arrived = everything.where(f"arrival_tm IS NULL OR arrival_tm <= TIMESTAMP_NTZ'{moment}'")
        expected = correct_trades(arrived).select(*KEY, *TRADE_PAYLOAD).collect()
        stood = as_of(history, moment).select(*KEY, *TRADE_PAYLOAD).collect()
        assert sorted(stood, key=str) == sorted(expected, key=str)


def test_a_later_run_settles_the_lines_of_earlier_ones(spark, tmp_path):
    layout = Layout(str(tmp_path / "market"))
    runs = {
        "20250602": ["2025-06-02,late,T,ABC,2025-06-02 10:00:00,1,ALDER,10.00,5", "2025-06-02,,Q,,,2,ALDER", "no event"],
        "20250603": ["2025-06-02,2025-06-03 18:00:00,T,XYZ,2025-06-02 10:00:00,1,ALDER,11.00,5", "2025-06-02,,,,,1,ALDER"],
    }

    def run(day):
        lines = spark.createDataFrame([(f"incoming/{day}/alder.csv", n, text) for n, text in enumerate(runs[day])], FEED_LINES)
        load_new_submissions(spark, lines, spark.createDataFrame([], FEED_LINES), layout, day)
        settle_rejected(spark, layout, day)
        return sorted((r.run_day, r.line_no, r.event_seq_nb, r.settled_run) for r in read_followed_up(spark, layout).collect())

    assert run("20250602") == [("20250602", 0, 1, None), ("20250602", 1, 2, None), ("20250602", 2, None, None)]
    after = [("20250602", 0, 1, "20250603"), ("20250602", 1, 2, None), ("20250602", 2, None, None), ("20250603", 1, 1, "20250603")]
    assert run("20250603") == after
    assert run("20250602") == after
    assert run("20250603") == after


def chunks_by_hand(files: dict[str, dict[int, str]]) -> set:
    found = set()
    for a in files:
        for b in files:
            for i in files[a] if a < b else ():
                for j in files[b]:
                    x, y, n = files[a], files[b], 0
                    if x[i] != y[j] or (i - 1 in x and x[i - 1] == y.get(j - 1)):
                        continue
                    while i + n in x and x[i + n] == y.get(j + n):
                        n += 1
                    if len({x[i + k] for k in range(n)}) > 1:
                        found.add((a, i, b, j, n))
    return found


def test_resent_chunks_equal_a_search_by_hand(spark):
    random = Random(5)
    # Few texts, long repeats and missing lines give chunks that begin and end inside runs of one text.
    files = {
        name: {n: text for n, text in enumerate(random.choices(["", "a", "b"], [5, 2, 1], k=60)) if random.random() > 0.05}
        for name in ("x", "y", "z")
    }
    files["w"] = {n + 7: text for n, text in files["x"].items()}
    rows = [("csv", name, n, text) for name, lines in files.items() for n, text in lines.items()]
    random.shuffle(rows)
    lines = spark.createDataFrame(rows + rows[:20], "feed string, file_name string, line_no bigint, line string")
    for lines_per_bin in (4, 1000):
        found = [tuple(r)[1:] for r in resent_chunks(lines, lines_per_bin).collect()]
        assert len(found) == len(set(found))
        assert set(found) == chunks_by_hand(files)
    assert resent_chunks(lines.limit(0)).count() == 0


def test_an_exchange_that_follows_a_second_later_shows_at_that_shift(spark):
    random, price, rows = Random(3), 1000, []
    for n in range(200):
        price += random.choice([-1, 1])
        for exchange, after in (("ALDER", 0), ("BIRCH", 1)):
            at = NOON + timedelta(seconds=20 * n + after)
            rows.append((DAY, "ABC", exchange, at, n, at, Decimal(price), 1, Decimal(price + 2), 1))
        rows.append((DAY, "ABC", "STILL", NOON + timedelta(seconds=n), n, NOON, Decimal(5), 1, Decimal(6), 1))
    quotes = spark.createDataFrame(rows, CORRECTED_QUOTE)
    found = {(r.exchange_a, r.exchange_b, r.lag_s): r.correlation for r in lead_lag(midpoint_changes(quotes), shifts=(1, 300)).collect()}
    assert set(found) == {("ALDER", "BIRCH", 1), ("ALDER", "BIRCH", 300)}
    assert found["ALDER", "BIRCH", 1] == 1
    assert abs(found["ALDER", "BIRCH", 300]) < 0.4


def test_lead_lag_does_not_depend_on_the_hours_compared_in_one_piece(spark):
    random, rows = Random(5), []
    for exchange, top in (("ALDER", 500), ("BIRCH", 500), ("CEDAR", 10**13)):  # the last one's products exceed 64 bits
        for n in range(120):
            at = NOON + timedelta(seconds=random.randrange(4 * 3600))
            bid = Decimal(random.randrange(1, top))
            rows.append((DAY, "ABC", exchange, at, n, at, bid, 1, bid + 1, 1))
    prices = midpoint_changes(spark.createDataFrame(rows, CORRECTED_QUOTE)).cache()
    found = [sorted(map(tuple, lead_lag(prices, span_minutes=n).collect())) for n in (10, 120, 24 * 60)]
    assert len(found[0]) == 27 and found[0] == found[1] == found[2]


def test_feed_lines_are_parsed_before_the_history_reads_them(spark, small_dir, monkeypatch):
    read = []
    monkeypatch.setattr(loads, "record_history", lambda spark, events, layout: read.append(events))
    monkeypatch.setattr(loads, "read_history", lambda spark, layout: None)
    loads.event_version_history(spark, small_dir)
    assert all("/staged/" in path for path in read[1].inputFiles())
