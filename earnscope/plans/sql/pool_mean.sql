SELECT row_id, field, n_draws, pooled FROM mean_guesses
