"""Daily token use and monthly brand sentiment on small made-up tables."""

import datetime

from glint.plans import reviews


def test_brand_sentiment_by_month(spark, tmp_path):
    dates = ["2026-01-03", "01/20/2026", "2026-02-01", "2026-04-09", None]
    rows = [(i, "s.csv", "a", r, d, "text", "title", p, 1, 0.5) for i, (r, d, p) in enumerate(
        [("5", dates[0], "P1"), ("2", dates[1], "P2"), ("4.0", dates[2], "P1"), ("1", dates[3], "P1"), ("5", dates[4], "P1"),
         ("five", dates[0], "P1"), ("5", dates[0], "P9")])]
    spark.createDataFrame(rows + rows[:1], "review_id long, source_file string, author_id string, label_rating string, "
                          "submission_time string, review_text string, review_title string, product_id string, "
                          "total_feedback_count long, helpfulness double").write.parquet(f"{tmp_path}/reviews.parquet")
    spark.createDataFrame([("P1", 7), ("P2", 7)], "product_id string, brand_id long").write.parquet(f"{tmp_path}/products.parquet")
    got = {str(r.month): (r.brand_id, r.n_reviews, r.positive_share, r.change)
           for r in reviews.brand_sentiment_by_month(spark, str(tmp_path)).collect()}
    assert got == {"2026-01-01": (7, 2, 0.5, None), "2026-02-01": (7, 1, 1.0, 0.5), "2026-04-01": (7, 1, 0.0, None)}
