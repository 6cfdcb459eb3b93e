"""Models trained on current trip data: tariffs, durations, disputes, locations and demand."""
