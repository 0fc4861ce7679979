SELECT row_id, field, n_draws, pooled, n_votes FROM voted_guesses
