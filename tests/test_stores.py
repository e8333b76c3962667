"""Store clients and source options, checked on stand-ins (no server here)."""

import json
import sys
import types

from ordertally.sinks.kv_store import PIPELINE_CHUNK, RedisStore
from ordertally.sources.streams import kafka_starting_offsets


class FakePipeline:
    """A made-up pipeline that records the commands it is sent."""

    def __init__(self, log):
        self.log, self.pending = log, []

    def set(self, key, value):
        self.pending.append(("SET", key, value))

    def hset(self, key, field, value):
        self.pending.append(("HSET", key, field, value))

    def execute(self):
        self.log.append(list(self.pending))
        self.pending = []


class FakeRedis:
    instances = []

    def __init__(self, host, port, db):
        self.address, self.batches, self.closed = (host, port, db), [], False
        FakeRedis.instances.append(self)

    def pipeline(self, transaction=True):
        return FakePipeline(self.batches)

    def close(self):
        self.closed = True


def test_redis_client_sends_absolute_writes_and_closes(monkeypatch):
    monkeypatch.setitem(sys.modules, "redis", types.SimpleNamespace(Redis=FakeRedis))
    client = RedisStore("cache", 6380, 2).open(batch_id=3, partition_id=0)
    rows = [("OrderCount-20200109", None, 2)] + [("OrderCount2-20200109", f"total{i:02d}", i)
                                                  for i in range(PIPELINE_CHUNK + 1)]
    client.write(iter(rows))
    client.close()
    conn = FakeRedis.instances[-1]
    assert conn.address == ("cache", 6380, 2) and conn.closed
    sent = [cmd for batch in conn.batches for cmd in batch]
    assert sent[0] == ("SET", "OrderCount-20200109", 2)
    assert sent[1] == ("HSET", "OrderCount2-20200109", "total00", 0)
    assert len(sent) == len(rows) and [len(b) for b in conn.batches] == [PIPELINE_CHUNK, 2]


def test_kafka_starting_offsets(spark):
    positions = spark.createDataFrame([("t", 0, 5), ("t", 1, 0), ("u", 0, 9)],
                                      "topic string, partition int, start bigint")
    assert json.loads(kafka_starting_offsets(positions)) == {"t": {"0": 5, "1": 0}, "u": {"0": 9}}
