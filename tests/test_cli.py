import contextlib
import io
import os

from epiframe.__main__ import available, main


def test_cli_lists_jobs_and_runs_one(spark, data_root, scratch):
    assert "peak_day" in available() and "first_peak_report" in available()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        main(["peak_day", os.path.join(data_root, "sf0.001"), "--show", "5"])
    assert "tweets" in buf.getvalue()
    out = os.path.join(scratch, "peak")
    main(["tweets_per_month", os.path.join(data_root, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
