"""A small hand-made purchase history with known refill results.

The rows are made up for the tests: four customers, three known articles,
two molecules, one line with an unknown article and one without a WHO code.
"""

import datetime as dt

D = dt.date
TS = dt.datetime(2024, 1, 1, 3, 0)

ORDER_SCHEMA = (
    "cust_no bigint, transaction_dte date, ord_no bigint, ord_line_no int, "
    "pharm_no bigint, official_pharmacode bigint, product_atc_who string, "
    "product_atc_ephmra string, mixed_dot double, product_dot_unit_pcg double, "
    "days_since_last_order bigint, extract_ts timestamp_ntz, "
    "product_segment string, adr_typ string")

# line, cust, date, pharm_no, code, EPHMRA, WHO, DOT
HISTORY = [
    (1, 1, D(2023, 1, 1), 10, 100, "A10J1XYZ", "W", 30.0),
    (2, 1, D(2023, 1, 31), 10, 100, "A10J1XYZ", "W", 30.0),
    (3, 1, D(2023, 10, 28), 10, 100, "A10J1XYZ", "W", 30.0),
    (4, 1, D(2023, 10, 28), 20, 200, "C10A1", "W", 90.0),
    (5, 2, D(2023, 1, 1), 20, 200, "C10A1", "W", 90.0),
    (6, 2, D(2023, 5, 4), 20, 200, "C10A1", "W", 90.0),
    (7, 2, D(2023, 5, 5), 20, 200, "C10A1", "W", 90.0),
    (8, 2, D(2023, 7, 25), 20, 200, "C10A1", "W", 90.0),
    (9, 2, D(2023, 11, 1), 20, 200, "C10A1", "W", 90.0),
    (10, 3, D(2023, 12, 31), 30, 300, "N02B", "W", 60.0),
    (11, 3, D(2024, 1, 15), 40, 999, "N02B", "W", 60.0),
    (12, 4, D(2023, 6, 1), 10, 100, "A10J1XYZ", None, 30.0),
]

DAYS_SINCE = {1: 120, 2: 30, 3: 400, 4: 200}


def order_rows():
    return [(c, d, line, 1, p, code, who, eph, dot, None, DAYS_SINCE[c], TS,
             "140:Diabetes", "PRIV")
            for line, c, d, p, code, eph, who, dot in HISTORY]


def frames(spark):
    lines = spark.createDataFrame(order_rows(), ORDER_SCHEMA)
    articles = spark.createDataFrame(
        [(100, 1100, "A", "A full", "TAB", "5", 10.0),
         (200, 1200, "B", "B full", "TAB", "10", 30.0),
         (300, 1300, "C", "C full", "CAP", "1", 20.0)],
        "PHARMACODE bigint, ART_ANR bigint, ART_BASENAME string, "
        "ART_FULLNAME string, ART_FORM string, CONCT string, ART_MULTIPL double")
    molecules = spark.createDataFrame(
        [(1100, "mol a", "MONO"), (1200, "mol b", "MONO")],
        "ART_ANR bigint, mol_text string, mono_combi string")
    return lines, articles, molecules


# line -> gap, ratio, early, late, score, switch, trend
EXPECTED_LINES = {
    1: (None, None, 0, 0, None, 0.0, -1),
    2: (30, 1.0, 0, 0, 1.0, 0.666667, -1),
    3: (270, 9.0, 0, 1, 0.111111, 6.0, -1),
    4: (0, 0.0, 1, 0, 0.5, 2.0, 0),
    5: (None, None, 0, 0, None, 0.0, 1),
    6: (123, 1.366667, 0, 1, 0.731707, 1.366667, 1),
    7: (1, 0.011111, 1, 0, 0.502793, 0.011111, 1),
    8: (81, 0.9, 0, 0, 0.909091, 0.9, 1),
    9: (99, 1.1, 0, 0, 0.909091, 1.1, 1),
    10: (None, None, 0, 0, None, 0.0, 0),
}

# cust -> mean score, median ratio, std ratio, mean composite, (I, S, D),
#         risk, itd_ratio, dominant
EXPECTED_CUSTOMERS = {
    1: (0.537037, 1.0, 4.932883, 0.137588, (0, 1, 3), 0.875, 0.0, "Declining"),
    2: (0.763171, 1.0, 0.587525, 0.045790, (5, 0, 0), -0.5, 5.0, "Improving"),
    3: (None, None, None, None, (0, 1, 0), 0.5, 0.0, "Stable"),
}
