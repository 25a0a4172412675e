"""The snapshot store: month layout, pruned reads, exclusive publishing, rejected loads."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlens.plans import refresh as rf
from orderlens.sources.snapshots import PublishConflict, Snapshot, SnapshotStore
from samples import HEADER15, feed, record, sample_customers, sample_orders, sample_products


@pytest.fixture()
def store(spark, scratch):
    s = SnapshotStore(spark, scratch)
    s.import_tables(sample_customers(spark), sample_products(spark), sample_orders(spark))
    return s


def test_orders_are_stored_by_month(store):
    months = sorted(store.latest().months)
    assert months == ["2023-11-01", "2024-01-01", "2024-02-01", "2024-03-01", "2024-04-01", "2024-05-01"]


def test_date_range_reads_only_matching_months(store):
    orders = store.read(start=dt.date(2024, 2, 10), end=dt.date(2024, 3, 31)).orders
    files = orders.inputFiles()
    assert files and all("sale_month=2024-02-01" in f or "sale_month=2024-03-01" in f for f in files)
    assert sorted(r["order_id"] for r in orders.collect()) == ["s3", "s4"]


def test_a_version_is_published_once(store):
    latest = store.latest()
    with pytest.raises(PublishConflict):
        store.publish(Snapshot(latest.version, latest.customers, latest.products, latest.months))


def test_rejected_load_can_raise(spark, store):
    lines, files = feed(spark, [("a.csv", dt.datetime(2024, 7, 1), HEADER15, [record(quantity="2.5")])])
    with pytest.raises(rf.RefreshRejected):
        rf.refresh(store, lines, files, raise_on_reject=True)
    assert store.versions() == [1]


def test_a_load_that_overlaps_another_fails(spark, scratch):
    from orderlens.plans.refresh import refresh
    from orderlens.sources.snapshots import PublishConflict, SnapshotStore

    store = SnapshotStore(spark, scratch)
    store.import_tables(sample_customers(spark), sample_products(spark), sample_orders(spark))
    one = feed(spark, [("a.csv", dt.datetime(2024, 7, 1), HEADER15, [record(order_id="one")])])
    two = feed(spark, [("b.csv", dt.datetime(2024, 7, 2), HEADER15, [record(order_id="two")])])

    def meanwhile(stage):
        if stage == "orders":
            refresh(store, *two)

    with pytest.raises(PublishConflict):
        refresh(store, *one, on_stage=meanwhile)
    refresh(store, *one)
    assert {"one", "two"} <= {r.order_id for r in store.read().orders.collect()}


class _StoppedWhilePublishing(RuntimeError):
    pass


class _StreamThatStops:
    """An output stream that writes half of its first piece and then fails, as when a process dies."""

    def __init__(self, stream):
        self.stream = stream

    def write(self, data):
        self.stream.write(data[: len(data) // 2])
        self.stream.close()
        raise _StoppedWhilePublishing

    def close(self):
        pass


class _FileSystemThatStops:
    def __init__(self, fs):
        self.fs = fs

    def __getattr__(self, name):
        return getattr(self.fs, name)

    def create(self, path, overwrite):
        return _StreamThatStops(self.fs.create(path, overwrite))


def test_a_load_after_a_stop_while_publishing(spark, store):
    load = feed(spark, [("a.csv", dt.datetime(2024, 7, 1), HEADER15, [record(order_id="one")])])
    working = store._fs
    store._fs = _FileSystemThatStops(working)
    for _ in range(2):
        with pytest.raises(_StoppedWhilePublishing):
            rf.refresh(store, *load)
        assert store.latest().version == 1
    store._fs = working
    assert rf.refresh(store, *load).accepted
    assert "one" in {r.order_id for r in store.read().orders.collect()}


def test_a_load_after_a_manifest_cut_short(spark, store):
    out = store._fs.create(store._Path(store._commit_path(2)), False)
    out.write(bytearray(b'{"complete": tr'))
    out.close()
    load = feed(spark, [("a.csv", dt.datetime(2024, 7, 1), HEADER15, [record(order_id="one")])])
    assert rf.refresh(store, *load).accepted
    assert store.latest().version == 3
    latest = store.latest()
    with pytest.raises(PublishConflict):
        store.publish(Snapshot(2, latest.customers, latest.products, latest.months))
