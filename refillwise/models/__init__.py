"""Boosted-tree models: training, scoring, learning curves, importance, SHAP."""
