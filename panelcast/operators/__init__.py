"""DataFrame operators of the panel: cleaning, alignment, transforms, models, scores."""
