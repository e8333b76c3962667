"""A two-batch stream of hand-made orders with known counters.

Batch 1 holds a late order, a repeat of an earlier order id and a day
with nothing paid.
"""

from tests.helpers import order

BATCH_0 = [
    order("o1", "20200109235958", 100, 1),
    order("o2", "20200109235959", 250, 0),
    order("o3", "20200110000000", 399, 1),
    order("o4", "20200110000030", 0, 1),
    order("o5", "20200110010500", 40, 0),
]
BATCH_1 = [
    order("o6", "20200109235800", 7, 1),
    order("o3", "20200110000000", 399, 1),
    order("o7", "20200111120000", 55, 0),
]

DAILY = {
    "20200109": (3, 2, 107),
    "20200110": (4, 3, 798),
    "20200111": (1, 0, 0),
}

HASHES = {
    ("OrderCount2-20200109", "total"): 3, ("OrderCount2-20200109", "success"): 2,
    ("OrderCount2-20200109", "fee"): 107, ("OrderCount2-20200109", "total23"): 3,
    ("OrderCount2-20200109", "success23"): 2, ("OrderCount2-20200109", "fee23"): 107,
    ("OrderCount2-20200110", "total"): 4, ("OrderCount2-20200110", "success"): 3,
    ("OrderCount2-20200110", "fee"): 798, ("OrderCount2-20200110", "total00"): 3,
    ("OrderCount2-20200110", "success00"): 3, ("OrderCount2-20200110", "fee00"): 798,
    ("OrderCount2-20200110", "total01"): 1, ("OrderCount2-20200110", "success01"): 0,
    ("OrderCount2-20200110", "fee01"): 0,
    ("OrderCount2-20200111", "total"): 1, ("OrderCount2-20200111", "success"): 0,
    ("OrderCount2-20200111", "fee"): 0, ("OrderCount2-20200111", "total12"): 1,
    ("OrderCount2-20200111", "success12"): 0, ("OrderCount2-20200111", "fee12"): 0,
}

PAID_COUNTERS = {"OrderCount-20200109": 2, "OrderCount-20200110": 3, "OrderCount-20200111": 0}

MINUTES = {
    ("20200109", "23", "58"): (1, 1, 7),
    ("20200109", "23", "59"): (2, 1, 100),
    ("20200110", "00", "00"): (3, 3, 798),
    ("20200110", "01", "05"): (1, 0, 0),
    ("20200111", "12", "00"): (1, 0, 0),
}

# 10-minute windows sliding by 5 minutes, keyed by window start.
SLIDING_10_BY_5 = {
    "2020-01-09 23:50:00": (3, 2, 107),
    "2020-01-09 23:55:00": (6, 5, 905),
    "2020-01-10 00:00:00": (3, 3, 798),
    "2020-01-10 01:00:00": (1, 0, 0),
    "2020-01-10 01:05:00": (1, 0, 0),
    "2020-01-11 11:55:00": (1, 0, 0),
    "2020-01-11 12:00:00": (1, 0, 0),
}
