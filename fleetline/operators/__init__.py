"""Relational operators of the fleet jobs: cleaning, motion, anomalies, facts."""
