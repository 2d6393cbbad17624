"""Models trained on the features. Each is trained on snapshots earlier than those it scores."""
