"""Models for master data imputation and early warnings. Each trains on its full training set, on the cluster."""
