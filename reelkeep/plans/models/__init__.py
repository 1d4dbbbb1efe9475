"""Machine learning jobs that impute missing catalog values and model voter preferences.

Each prediction job also holds out some labeled examples from training and returns them, so that
prediction quality can be evaluated on every run.
"""
