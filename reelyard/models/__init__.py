"""Models fitted to the catalog. Training is deterministic.

Predictive models are trained on titles before a cutoff year and evaluated on the later ones.
"""
