${recommended_by_neighbours}
