"""Refreshing an encoded store: only new and changed documents reach the encoder."""

import copy
import os
import uuid

import numpy as np
import pytest
from conftest import base_record, records_frame

from talentsieve.operators import store
from talentsieve.operators.store import refresh_store, write_encoded_store


def counting_encoder(folder):
    """An encoder that leaves one file for each text it sees, so that tasks in other processes can be counted."""
    def load():
        def encode(texts):
            for text in texts:
                with open(os.path.join(folder, uuid.uuid4().hex), "w") as out:
                    out.write(text)
            return np.array([[len(text), text.count("e"), 1.0] for text in texts])
        return encode
    return load


def records(spark, **headlines):
    found = []
    for name, headline in headlines.items():
        record = copy.deepcopy(base_record())
        record["candidate_id"], record["profile"]["headline"] = name, headline
        record["signals"]["connection_count"] = len(found)
        found.append(record)
    return records_frame(spark, found)


def test_only_changes_are_encoded(spark, tmp_path):
    seen = tmp_path / "seen"
    seen.mkdir()
    encoder, stores = counting_encoder(str(seen)), [str(tmp_path / f"v{k}") for k in range(4)]
    write_encoded_store(records(spark, a="one", b="two", gone="three"), stores[0], encoder)
    assert len(list(seen.iterdir())) == 3
    later = records(spark, b="two", a="one more", c="four")
    found = {r.candidate_id: r for r in refresh_store(later, stores[0], stores[1], encoder).collect()}
    assert {k: r.action for k, r in found.items()} == {"a": "changed", "b": "unchanged", "c": "new"}
    texts = [path.read_text() for path in seen.iterdir()]
    assert len(texts) == 5 and sum("one more" in t or "four" in t for t in texts) == 2
    records_now = {r.candidate_id: r.signals.connection_count for r in spark.read.parquet(f"{stores[1]}/records").collect()}
    assert records_now == {"b": 0, "a": 1, "c": 2}
    again = refresh_store(later, stores[1], stores[2], encoder).collect()
    assert {r.action for r in again} == {"unchanged"} and len(list(seen.iterdir())) == 5
    afresh = {r.candidate_id: r.embedding for r in refresh_store(later, None, stores[3], encoder).collect()}
    assert afresh == {k: r.embedding for k, r in found.items()} == {r.candidate_id: r.embedding for r in again}


def test_records_are_written_once(spark, tmp_path, monkeypatch):
    """Made-up records, one of them without any content; only the comparison with an old store needs a table of its own."""
    written, materialize = [], store.materialize
    monkeypatch.setattr(store, "materialize", lambda df, name="stage": written.append(name) or materialize(df, name))
    current = records_frame(spark, [base_record(), {"candidate_id": "empty"}])
    write_encoded_store(current, str(tmp_path / "v0"))
    assert written == []
    assert {r.action for r in refresh_store(current, str(tmp_path / "v0"), str(tmp_path / "v1")).collect()} == {"unchanged"}
    assert written == ["store-changes"]
    kept = {r.candidate_id: r for r in spark.read.parquet(str(tmp_path / "v1" / "records")).collect()}
    assert kept == {r.candidate_id: r for r in current.select(*store.RECORD_COLUMNS).collect()}
    with pytest.raises(RuntimeError, match="different ids"):
        refresh_store(current.unionByName(current), None, str(tmp_path / "v2"))
