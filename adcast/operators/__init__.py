"""DataFrame operators: profiles, group features, encoders, corpus, splits, models, blends, images."""
