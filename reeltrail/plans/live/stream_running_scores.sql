${pair_scores}
