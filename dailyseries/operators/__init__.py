"""Panel, series, feature, window, evaluation and model operators."""
