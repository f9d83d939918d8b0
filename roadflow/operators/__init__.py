"""Composable DataFrame operators: each takes DataFrames and returns a lazy
DataFrame; none of them triggers a Spark job."""
