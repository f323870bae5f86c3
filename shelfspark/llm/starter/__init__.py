"""Small labelled datasets and templates for running the operators before labelling your own data.

All examples are synthetic, generated by seeded rules. For a real corpus, label a sample using the
same schema and pass it to the operator's ``train_`` function, alone or with these examples.
"""
