"""Visitor purchase analytics and prediction on Spark.

The library reads a nested web-session table (one row per visit, with hits and
products inside), reports traffic and sales, labels visitors who buy on a
return visit, builds first-visit feature tables, trains and stores classifiers,
and ranks new visitors for targeting. Every job is a DataFrame plan or a Spark
ML pipeline; functions take DataFrames or table folders and return DataFrames.
"""

LABEL = "will_buy_on_return_visit"

TRAIN_WINDOW = ("20160801", "20170430")
EVAL_WINDOW = ("20170501", "20170630")
SCORE_WINDOW = ("20170701", "20170801")
