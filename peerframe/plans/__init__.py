"""Analysis plans: DataFrame-to-DataFrame steps from current statements to reports."""
