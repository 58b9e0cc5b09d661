"""DataFrame-to-DataFrame transformations. None of them modifies a stored table.

- Building blocks: ``joins``, ``ranking``, ``sketches``, ``components``.
- Run history: ``records``, ``run_stats``, ``fleet``, ``failures``, ``causes``, ``trends``,
  ``forecasts``, ``audits``.
- Pages: ``reports``, ``chunking``.
- Text embeddings: ``embedding``, ``latent_space``, ``word_pieces``, ``onnx_model``.
- Search, high to low level: ``retrieval``, ``neighbours``, ``cells``, ``matching``, ``clustering``.
- Requests: ``requests``, ``answering``, ``questions``, ``playbook``, ``readonly_sql``.
"""
