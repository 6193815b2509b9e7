"""Learned jobs on the rental history: late-return risk, demand forecast, segments, recommendations, churn."""
