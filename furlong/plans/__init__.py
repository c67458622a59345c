"""Plans that combine the feature families into the wide training table."""
