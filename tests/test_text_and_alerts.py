"""Tokenizers, month labels and air-quality parsing on small hand-made rows."""

from pyspark.sql import functions as F

from tidewater.functions import space_tokens, strict_int, whitespace_words
from tidewater.operators import alerts as A
from tidewater.operators import text as T


def _one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_whitespace_and_space_tokens(spark):
    lines = ["oak Oak oak,", "oak  elm ", " oak", "oak\telm", "oak\x0belm", "", "   ", None]
    df = _one_col(spark, lines).select("v", whitespace_words(F.col("v")).alias("w"),
                                       space_tokens(F.col("v")).alias("s"))
    got = {r.v: (r.w, r.s) for r in df.collect()}
    assert got["oak Oak oak,"] == (["oak", "Oak", "oak,"], ["oak", "Oak", "oak,"])
    assert got["oak  elm "] == (["oak", "elm"], ["oak", "", "elm"])
    assert got[" oak"] == (["oak"], ["", "oak"])
    assert got["oak\telm"] == (["oak", "elm"], ["oak\telm"])
    assert got["oak\x0belm"] == (["oak\x0belm"], ["oak\x0belm"])
    assert got[""] == ([], [""])
    assert got["   "] == ([], [])
    assert got[None] == (None, None)


def test_word_counts_keep_case_and_punctuation(spark):
    # Made-up comment texts for the test.
    df = _one_col(spark, ["good Good good,\r\nnice day", None, "good\x0bday  好。"], "content")
    got = {r.word: r.n for r in T.word_count(df).collect()}
    assert got == {"good": 1, "Good": 1, "good,": 1, "nice day": 1, "good\x0bday": 1, "好。": 1}
    tokens = {r.token: r.n for r in T.token_count(df, "content", by_line=True).collect()}
    assert tokens[""] == 1 and tokens["good"] == 1 and tokens["nice day"] == 1


def test_month_tokens_and_labels(spark):
    lines = _one_col(spark, ["2018-03  2018-04\r", "2018-02\r", " 2018-02", "", "   ", "2017-9", "2017-13",
                             "２０１７-０９", "2017/09", "2018-01\r\r", "\t2018-05\t"], "value")
    counts = {r.token: r.n for r in T.token_count(lines, "value").collect()}
    assert counts["2018-03"] == 1 and counts["2018-04"] == 1 and counts["2018-02"] == 2
    assert counts[""] == 3 and counts["2018-01\r"] == 1
    labelled = {r.value: r.valid for r in T.with_month_label(lines).collect()}
    assert labelled[" 2018-02"] and labelled["2018-02\r"] and labelled["\t2018-05\t"]
    for bad in ["2018-03  2018-04\r", "", "   ", "2017-9", "2017-13", "２０１７-０９", "2017/09", "2018-01\r\r"]:
        assert not labelled[bad], bad


def test_strict_int(spark):
    values = [" 12 ", "+5", "-007", "1.5", "", "NA", "１２", "99999999999", "\t8\r", "2147483647", "-2147483648"]
    got = {r.v: r.i for r in _one_col(spark, values).select("v", strict_int(F.col("v")).alias("i")).collect()}
    assert got == {" 12 ": 12, "+5": 5, "-007": -7, "1.5": None, "": None, "NA": None, "１２": None,
                   "99999999999": None, "\t8\r": 8, "2147483647": 2147483647, "-2147483648": -2147483648}


FEED = [
    "t1,7,150,350,800,60,1200,400",
    "t2,7,149,349,799,59,1199,399",
    "t3,0,999,999,999,999,9999,999",
    "t4, 8, 10, 10, 10, 61 , 10, 10",
    "t5,-1,151,0,0,0,0,0,extra",
    "t6,7,150,350",
    "t7,7,1.5,0,0,0,0,0",
    "",
    "t8\t7\t1\t1\t1\t1\t1\t1",
    "t9,7,1,1,1,1,1,",
]


def test_parse_and_reject(spark):
    lines = _one_col(spark, FEED, "value")
    rejects = {r.value: r.reason for r in A.reading_rejects(lines).collect()}
    assert rejects == {"t6,7,150,350": "too_few_fields", "t7,7,1.5,0,0,0,0,0": "bad_integer",
                       "": "too_few_fields", "t8\t7\t1\t1\t1\t1\t1\t1": "too_few_fields",
                       "t9,7,1,1,1,1,1,": "bad_integer"}
    assert A.parse_readings(lines).count() + len(rejects) == len(FEED)


def test_threshold_alerts_limits_inclusive(spark):
    readings = A.parse_readings(_one_col(spark, FEED, "value"))
    alerts = A.threshold_alerts(readings).collect()
    by_time = {}
    for a in alerts:
        by_time.setdefault(a.time, []).append(a.metric)
    assert by_time == {"t1": ["PM2.5", "PM10", "SO2", "CO", "NO2", "O3"], "t4": ["CO"], "t5": ["PM2.5"]}
    lines = [r.line for r in A.format_alerts(A.threshold_alerts(readings)).collect()]
    assert "t4 | 8 | CO | 61" in lines and "t5 | -1 | PM2.5 | 151" in lines


def test_station_statistics(spark):
    readings = A.parse_readings(_one_col(spark, FEED + [FEED[0]], "value"))
    share = {r.station_id: (r.readings, r.alerted, r.share) for r in A.station_exceedance_share(readings).collect()}
    assert share[7] == (3, 2, 2 / 3) and 0 not in share and share[-1] == (1, 1, 1.0)
    peaks = {(r.station_id, r.metric): r.peak for r in A.peak_reading_per_station(readings).collect()}
    assert peaks[(0, "NO2")] == 9999 and peaks[(7, "PM2.5")] == 150
    counts = {(r.station_id, r.metric): r.alerts for r in A.alert_counts_by_station(A.threshold_alerts(readings)).collect()}
    assert counts[(7, "CO")] == 2


def test_vocabulary_counts_same_with_and_without_broadcast(spark):
    # Made-up comment texts for the test.
    texts = _one_col(spark, ["good good, Good nice", "nice nice 好 差", None, "bad"], "content")
    vocabulary = _one_col(spark, ["good", "nice", "好", "never"], "word")
    small = {r.word: r.n for r in T.vocabulary_counts(texts, vocabulary).collect()}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = {r.word: r.n for r in T.vocabulary_counts(texts, vocabulary).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert small == large == {"good": 1, "nice": 3, "好": 1}
