"""Parsing delivered rating and point lines."""

from table_checks import duck

from kestrel.plans import svm_jobs

# Made-up lines for the test: good, blank, header, CR, padded, bad numbers.
RATING_LINES = [
    ("f1.csv", 1, "row_id,col_id,rating"),
    ("f1.csv", 2, "1,2,3.5"),
    ("f1.csv", 3, " 4 ,\t5 ,-1 "),
    ("f1.csv", 4, "7,8,30e-1\r"),
    ("f1.csv", 5, "\r"),
    ("f1.csv", 6, ""),
    ("f1.csv", 7, "0,3,4"),
    ("f1.csv", 8, "3,,4"),
    ("f1.csv", 9, "3,4"),
    ("f1.csv", 10, "3,4,5,6"),
    ("f1.csv", 11, "3,4,N/A"),
    ("f1.csv", 12, "3,4,inf"),
    ("f1.csv", 13, "６０,4,2"),
    ("f1.csv", 14, "99999999999999999999,1,2"),
    ("f1.csv", 15, "2,3,1e999"),
    ("f1.csv", 16, "2,3,0"),
    ("f1.csv", 17, "2,3,4\r\r"),
    ("f1.csv", 18, "1,2,3.5"),
]

# Made-up point lines: good, header, CR, doubled space, tab, decimal comma, bad labels.
POINT_LINES = [
    ("p.txt", 1, "x1 x2 label"),
    ("p.txt", 2, "1.5 2.5 1"),
    ("p.txt", 3, "1.5 2.5 -1.0\r"),
    ("p.txt", 4, "1.5 2.5 +1"),
    ("p.txt", 5, "1.5  2.5 1"),
    ("p.txt", 6, "1.5\t2.5 1"),
    ("p.txt", 7, "1,5 2.5 1"),
    ("p.txt", 8, "1.5 2.5 0"),
    ("p.txt", 9, "1.5 2.5 2"),
    ("p.txt", 10, "nan 2.5 1"),
    ("p.txt", 11, "1.5 2.5 1 "),
    ("p.txt", 12, "1500e-3 2.5 -1"),
    ("p.txt", 13, ""),
    ("p.txt", 14, "1.5 2.5"),
]


def test_point_lines_match_sql(spark, sf_mid):
    con = duck(sf_mid)
    want = {(r[0], r[1], tuple(r[2]), r[3]) for r in con.sql(svm_jobs.READ_LABELED_POINTS_KEYS_SQL).fetchall()}
    got = {(r[0], r[1], tuple(r[2]), r[3]) for r in svm_jobs.read_labeled_points(spark, sf_mid).select(
        "file_name", "line_no", "features", "label").collect()}
    assert got == want
    n_lines = con.sql("SELECT count(*) FROM point_lines").fetchall()[0][0]
    assert len(got) + svm_jobs.rejected_point_lines(spark, sf_mid).count() == n_lines
