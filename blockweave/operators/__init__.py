"""DataFrame operators of co-clustering: the model, assignment, moments, updates, reordering."""
