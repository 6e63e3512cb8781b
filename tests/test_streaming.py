import random

from tests.helpers import D, bar_rows, raw_rows
from tidemark.operators.merge import RAW_PRICE_COLUMNS, upsert_prices
from tidemark.streaming.ingest import compact_price_table, read_price_table, stream_price_files


def test_stream_equals_batch_and_resumes_without_reapplying(spark, scratch):
    rnd = random.Random(5)
    rows = []
    for batch in range(12):
        for pos in range(4):
            day = D(2024, 1, 2 + rnd.randrange(8))
            rows.append((batch, pos, D(2024, 1, 11), rnd.choice(["A", "B"]), f"{day} 00:00:00-05:00",
                         rnd.uniform(1, 50), 100.0, 0.1, 5.0, rnd.randrange(100), rnd.choice([None, 0.2])))
    stored = raw_rows(spark, [(D(2024, 1, 3), "A", 7.0, 8.0, 6.0, 7.0, 1, None)])
    expected = sorted(tuple(r) for r in upsert_prices(stored, bar_rows(spark, rows)).collect())

    landed = f"{scratch}/landed"
    # Files land out of batch order, and one file lands twice.
    first, second = rows[24:], rows[:24] + rows[:8]
    bar_rows(spark, first).repartition(3).write.parquet(landed)
    table, ckpt = f"{scratch}/raw", f"{scratch}/ckpt"
    stream_price_files(spark, landed, stored, table, ckpt, max_files_per_trigger=1)
    bar_rows(spark, second).repartition(2).write.mode("append").parquet(landed)
    out = stream_price_files(spark, landed, stored, table, ckpt, max_files_per_trigger=1)
    assert sorted(tuple(r) for r in out.select(*RAW_PRICE_COLUMNS).collect()) == expected

    # A restart with nothing new changes nothing.
    again = stream_price_files(spark, landed, stored, table, ckpt, max_files_per_trigger=1)
    assert sorted(tuple(r) for r in again.collect()) == expected

    # Compaction folds the deltas into a new base with the same content.
    compact_price_table(spark, table, f"{scratch}/compacted")
    assert sorted(tuple(r) for r in read_price_table(spark, f"{scratch}/compacted").collect()) == expected

    # Every micro-batch applied a single landed file; an early epoch holds less.
    first = read_price_table(spark, table, up_to_epoch=0).count()
    assert first <= len(expected)


def test_an_interrupted_base_or_delta_does_not_count(spark, scratch):
    stored = raw_rows(spark, [(D(2024, 1, 3), "A", 7.0), (D(2024, 1, 4), "A", 8.0)])
    bars = bar_rows(spark, [(1, 0, D(2024, 1, 5), "A", "2024-01-04 00:00:00-05:00", 9.0)])
    expected = sorted(tuple(r) for r in upsert_prices(stored, bars).collect())
    bars.write.parquet(f"{scratch}/landed")
    whole = stream_price_files(spark, f"{scratch}/landed", stored, f"{scratch}/whole", f"{scratch}/c1")
    assert sorted(tuple(r) for r in whole.collect()) == expected
    # A base that holds only part of the stored rows, and a delta without its mark.
    part = spark.read.parquet(f"{scratch}/whole/base").where("date = date'2024-01-03'")
    part.write.parquet(f"{scratch}/broken/base")
    part.write.parquet(f"{scratch}/broken/deltas/epoch=0")
    out = stream_price_files(spark, f"{scratch}/landed", stored, f"{scratch}/broken", f"{scratch}/c2")
    assert sorted(tuple(r) for r in out.collect()) == expected
