"""Models built on the cleaned film data: hit prediction, revenue prediction and recommendations."""
