SELECT * FROM training_moments
