"""Models trained on candles and ticks. Fitting runs on Spark; only fixed-size results are collected to the driver."""
