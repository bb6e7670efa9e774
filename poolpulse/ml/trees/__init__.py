"""Level-wise random forest training with two capabilities that MLlib lacks.

Thousands of trees with different hyperparameters and folds share each pass over the data, and split
thresholds can be exact. All randomness comes from hashing a user, tree or node, and all counts are
integers, so results do not depend on data layout or on which trees are trained together.
"""
