"""peerframe: peer benchmarking and valuation of listed companies on Apache Spark.

From landed vendor feeds (company universe, annual statements, daily prices,
betas) it builds a clean company-year financial panel, derives growth,
margin, return, cash-flow, leverage and valuation ratios, and produces peer
statistics, implied share prices, correlations, outlier flags, risk
scorecards and dashboard extracts. Every step is a lazy DataFrame
transformation of built-in Spark expressions, so one plan serves four
companies or a whole market.
"""

__version__ = "0.1.0"
