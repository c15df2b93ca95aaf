"""Registry of the jobs and reports exposed by the CLI, grouped by domain and listed in dependency order."""

from signalmill.operators import profiling
from signalmill.plans import tables
from signalmill.plans.churn import advice, context, dataset, risk
from signalmill.plans.churn import features as churn_features
from signalmill.plans.churn import model as churn_model
from signalmill.plans.crm import accounts, load, maintenance, quality
from signalmill.plans.hiring import demand, postings, skills
from signalmill.plans.hiring import refresh as hiring_refresh
from signalmill.plans.housing import audit, errors, exploration
from signalmill.plans.housing import features as housing_features
from signalmill.plans.housing import ingest as housing_ingest
from signalmill.plans.housing import model as housing_model
from signalmill.plans.knowledge import answers, collection, retrieval
from signalmill.plans.news import (
    categories,
    duplicates,
    editorial,
    preprocess,
    terms,
    topics,
)
from signalmill.plans.news import ingest as news_ingest
from signalmill.plans.news import refresh as news_refresh
from signalmill.plans.posts import ingest as posts_ingest
from signalmill.plans.posts import sentiment
from signalmill.streaming import hiring, texts, usage

COMMANDS = {
    "crm": (
        quality.quality_report,
        load.load_extracts,
        accounts.search_accounts,
        accounts.newest_accounts,
        accounts.service_summary,
        accounts.attention_list,
        maintenance.align_tiers,
        maintenance.delete_accounts,
        maintenance.export_masked_customers,
    ),
    "churn": (
        dataset.refresh_dataset,
        dataset.update_labels,
        churn_features.build_features,
        churn_features.backfill_features,
        churn_features.read_feature_version,
        dataset.build_training_table,
        dataset.build_feature_matrix,
        churn_model.train_churn_models,
        churn_model.tune_churn_model,
        churn_model.explain_churn_model,
        churn_model.evaluate_churn_model,
        churn_model.score_customers,
        advice.store_strategies,
        advice.advise_customers,
        advice.advise_requested,
        context.look_up_context,
        risk.work_list,
        risk.tier_summary,
        risk.business_value,
        risk.threshold_sweep,
        risk.roc_pr_curves,
        risk.score_histogram,
    ),
    "housing": (
        profiling.profile,
        profiling.approximate_profile,
        exploration.price_histogram,
        exploration.price_box_plot,
        exploration.price_correlations,
        exploration.market_breakdown,
        exploration.sample_listings,
        housing_ingest.ingest_listings,
        housing_features.build_property_features,
        housing_features.feature_statistics,
        housing_model.train_price_models,
        housing_model.registered_models,
        housing_model.predict_prices,
        audit.accuracy_by_state,
        audit.audit_prices,
        errors.error_metrics,
        errors.most_accurate_states,
        errors.best_and_worst,
    ),
    "news": (
        editorial.validate_articles,
        editorial.export_previews,
        categories.address_categories,
        news_ingest.discover_links,
        news_ingest.load_archive,
        news_ingest.ingest_pages,
        preprocess.process_new_articles,
        news_refresh.refresh_corpus,
        terms.build_vocabulary,
        terms.article_weights,
        terms.article_keywords,
        duplicates.flag_near_duplicates,
        topics.write_term_report,
        topics.training_split,
        topics.train_topic_models,
        topics.tune_topic_model,
        topics.evaluate_topic_model,
        topics.topic_curves,
        topics.topic_terms,
        topics.classify_articles,
        news_refresh.refresh_topics,
    ),
    "posts": (
        posts_ingest.load_posts,
        posts_ingest.process_new_posts,
        posts_ingest.sentiment_distribution,
        posts_ingest.balanced_sample,
        sentiment.train_sentiment_models,
        sentiment.score_posts,
        sentiment.weigh_unlabelled,
        sentiment.label_scores,
        sentiment.learning_curve,
    ),
    "knowledge": (
        collection.add_uploads,
        collection.ingest_folder,
        collection.index_documents,
        collection.embed_new_chunks,
        retrieval.vector_search,
        retrieval.related_vectors,
        retrieval.keyword_search,
        retrieval.context_blocks,
        answers.answer_questions,
        answers.with_verdicts,
    ),
    "hiring": (
        hiring_refresh.refresh_job_market,
        postings.merge_sightings,
        postings.update_companies,
        postings.tag_postings,
        postings.write_run_log,
        skills.taxonomy_paths,
        skills.extract_new_skills,
        skills.demanded_skills,
        demand.update_trends,
        demand.update_partners,
        demand.category_demand,
        demand.hiring_profile,
    ),
    "streams": (
        texts.stream_posts,
        texts.stream_articles,
        texts.stream_sentiment,
        usage.stream_usage,
        hiring.stream_postings,
        hiring.stream_skill_counts,
    ),
    "tables": (
        tables.find_rows,
        tables.count_rows,
        tables.run_sql,
        tables.update_rows,
        tables.compact_table,
    ),
}
