"""Models trained on billing history to capture patterns that fixed thresholds miss.

Each forecast takes a `cutoff`, trains only on data available before it, and returns actual
outcomes alongside its predictions, so every run is also a backtest.
"""
