"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each constant is a complete query over the views ``bed_lines``,
``cpg_catalogue`` and ``site_blacklist``.  They spell the rules out the plain
way -- whole-partition windows, a product of samples and sites -- which is
fine for checking small tables and is exactly what the Spark jobs avoid.
The tests compare every job with its constant.
"""

from __future__ import annotations

# Building blocks, in dependency order.  Each is one CTE.
_CTES: dict[str, str] = {
    "call_lines": r"""
        select file_path, line_no, line, arrived_at,
               regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.[^.]*$', '') as sample_id
        from bed_lines
        where starts_with(file_path, 'landing/calls/')
          and suffix(file_path, '.bed')
          and strpos(substr(file_path, 15), '/') = 0""",
    "current_lines": r"""
        select * from (
            select *, max(arrived_at) over (partition by file_path) as latest from call_lines
        ) where arrived_at = latest""",
    "fielded": r"""
        select file_path, line_no, line, arrived_at, sample_id,
               len(string_split(line, chr(9))) as n_fields,
               regexp_replace(string_split(line, chr(9))[1], '^\s+|\s+$', '', 'g') as f1,
               regexp_replace(string_split(line, chr(9))[2], '^\s+|\s+$', '', 'g') as f2,
               regexp_replace(string_split(line, chr(9))[3], '^\s+|\s+$', '', 'g') as f3,
               regexp_replace(string_split(line, chr(9))[6], '^\s+|\s+$', '', 'g') as f6,
               regexp_replace(string_split(line, chr(9))[10], '^\s+|\s+$', '', 'g') as f10,
               regexp_replace(string_split(line, chr(9))[11], '^\s+|\s+$', '', 'g') as f11
        from current_lines where line_no <> 1""",
    "checked": r"""
        select *,
               case when n_fields < 11 then 'too_few_fields'
                    when not (regexp_full_match(f2, '[0-9]+') and regexp_full_match(f3, '[0-9]+')
                              and regexp_full_match(f10, '[0-9]+')
                              and try_cast(f2 as bigint) is not null and try_cast(f3 as bigint) is not null
                              and try_cast(f10 as bigint) is not null
                              and (f11 = '' or regexp_full_match(f11, '[0-9]+(\.[0-9]+)?')))
                    then 'bad_number' end as reason
        from fielded""",
    "calls": r"""
        select sample_id, chr, start, "end", strand, coverage, percent, file_path, line_no from (
            select sample_id,
                   regexp_replace(f1, '(?i)chr', '', 'g') as chr,
                   cast(f2 as bigint) as start, cast(f3 as bigint) as "end", f6 as strand,
                   cast(f10 as bigint) as coverage,
                   case when f11 = '' then null else cast(f11 as double) end as percent,
                   file_path, line_no,
                   row_number() over (partition by sample_id, regexp_replace(f1, '(?i)chr', '', 'g'),
                                      cast(f2 as bigint), f6 order by line_no desc) as rn
            from checked where reason is null
        ) where rn = 1""",
    "merged": r"""
        select * from (
            select coalesce(p.sample_id, m.sample_id) as sample_id,
                   coalesce(p.chr, m.chr) as chr,
                   case when p.start is not null then least(p.start, coalesce(m.start, p.start))
                        else m.start - 1 end as start,
                   concat_ws('/', case when p.start is not null then '+' end,
                                  case when m.start is not null then '-' end) as strand,
                   coalesce(p.coverage, 0) + coalesce(m.coverage, 0) as total_coverage,
                   (coalesce(p.coverage, 0) * coalesce(p.percent, 0.0)
                    + coalesce(m.coverage, 0) * coalesce(m.percent, 0.0))
                   / nullif(coalesce(p.coverage, 0) + coalesce(m.coverage, 0), 0) as avg
            from (select * from calls where strand = '+') p
            full outer join (select * from calls where strand = '-') m
              on p.sample_id = m.sample_id and p.chr = m.chr and p."end" = m.start
        ) where total_coverage > 0""",
    "caps": r"""
        select sample_id, n as n_rows, total_coverage as cap from (
            select sample_id, total_coverage,
                   row_number() over (partition by sample_id order by total_coverage) - 1 as i,
                   count(*) over (partition by sample_id) as n
            from merged
        ) where i = ((n - 1) * 1998 + 1000) // 2000""",
    "observed": r"""
        select m.sample_id, m.chr, m.start, m.strand, m.avg
        from merged m join caps c using (sample_id)
        where m.total_coverage >= 10 and m.total_coverage < c.cap""",
    "catalogue": r"""
        select regexp_replace(chr, '(?i)chr', '', 'g') as chr, start, "end" from cpg_catalogue""",
    "grid": r"""
        select chr, start, min("end") as "end" from catalogue
        where chr not in ('X', 'Y') group by chr, start""",
    "blacklist": r"""
        select regexp_replace(chr, '(?i)chr', '', 'g') as chr, start, reason from site_blacklist""",
    "grid_bl": r"""
        select g.* from grid g
        where not exists (select 1 from blacklist b where b.chr = g.chr and b.start = g.start)""",
    "samples": r"""
        select distinct sample_id from call_lines""",
    "aligned": r"""
        select s.sample_id, g.chr, g.start, g."end", o.strand, o.avg
        from samples s cross join grid g
        left join observed o on o.sample_id = s.sample_id and o.chr = g.chr and o.start = g.start""",
    "aligned_bl": r"""
        select s.sample_id, g.chr, g.start, g."end", o.strand, o.avg
        from samples s cross join grid_bl g
        left join observed o on o.sample_id = s.sample_id and o.chr = g.chr and o.start = g.start""",
}

_NEIGHBOURS_OVER = r"""
        select a.*,
               a.start - last_value(case when a.avg is not null then a.start end ignore nulls)
                   over (partition by a.sample_id, a.chr order by a.start
                         rows between unbounded preceding and current row) as b_dist,
               first_value(case when a.avg is not null then a.start end ignore nulls)
                   over (partition by a.sample_id, a.chr order by a.start
                         rows between current row and unbounded following) - a.start as f_dist,
               last_value(a.avg ignore nulls)
                   over (partition by a.sample_id, a.chr order by a.start
                         rows between unbounded preceding and current row) as b_meth,
               first_value(a.avg ignore nulls)
                   over (partition by a.sample_id, a.chr order by a.start
                         rows between current row and unbounded following) as f_meth
        from {source} a"""

_CTES["neighbours"] = _NEIGHBOURS_OVER.format(source="aligned")
_CTES["neighbours_bl"] = _NEIGHBOURS_OVER.format(source="aligned_bl")

_FAST_BODY = r"""
    select sample_id, chr, start, "end", strand,
           case when avg is not null then sample_id else 'imputed' end as sample,
           coalesce(avg, (b_meth * f_dist + f_meth * b_dist) / nullif(f_dist + b_dist, 0)) as avg
    from {source} where b_dist <= 1000 and f_dist <= 1000"""

_DEPENDS: dict[str, list[str]] = {
    "call_lines": [],
    "current_lines": ["call_lines"],
    "fielded": ["current_lines"],
    "checked": ["fielded"],
    "calls": ["checked"],
    "merged": ["calls"],
    "caps": ["merged"],
    "observed": ["caps"],
    "catalogue": [],
    "grid": ["catalogue"],
    "blacklist": [],
    "grid_bl": ["grid", "blacklist"],
    "samples": ["call_lines"],
    "aligned": ["observed", "grid", "samples"],
    "aligned_bl": ["observed", "grid_bl", "samples"],
    "neighbours": ["aligned"],
    "neighbours_bl": ["aligned_bl"],
}


def _needed(names: list[str]) -> list[str]:
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _DEPENDS[n]:
            visit(d)
        if n not in order:
            order.append(n)

    for n in names:
        visit(n)
    return order


def with_ctes(body: str, *uses: str) -> str:
    """Prefix ``body`` with the CTEs it uses and everything they depend on."""
    parts = [f"{n} as ({_CTES[n]}\n)" for n in _needed(list(uses))]
    return "with " + ",\n".join(parts) + "\n" + body


PARSE_CALLS_SQL = with_ctes("select * from calls", "calls")

COLLAPSE_STRANDS_SQL = with_ctes("select * from merged", "merged")

COVERAGE_CAP_SQL = with_ctes("select * from caps", "caps")

OBSERVED_SITES_SQL = with_ctes("select * from observed", "observed")

PREPARE_CATALOGUE_SQL = with_ctes("select * from grid", "grid")

ALIGN_TO_CATALOGUE_SQL = with_ctes("select * from aligned", "aligned")

NEAREST_NEIGHBOURS_SQL = with_ctes("select * from neighbours", "neighbours")

IMPUTE_COHORT_FAST_SQL = with_ctes(_FAST_BODY.format(source="neighbours"), "neighbours")

IMPUTE_COHORT_FAST_BLACKLISTED_SQL = with_ctes(_FAST_BODY.format(source="neighbours_bl"), "neighbours_bl")

IMPUTE_COHORT_FAST_UNGATED_SQL = with_ctes(
    r"""
    select sample_id, chr, start, "end", strand,
           case when avg is not null then sample_id else 'imputed' end as sample,
           coalesce(avg, (b_meth * f_dist + f_meth * b_dist) / nullif(f_dist + b_dist, 0)) as avg
    from neighbours""",
    "neighbours",
)

# ---- more building blocks ---------------------------------------------------------------

_CTES["kept"] = r"""
        select sample_id, chr, start, strand, coverage as total_coverage, percent as avg from calls"""
_CTES["kept_caps"] = r"""
        select sample_id, n as n_rows, total_coverage as cap from (
            select sample_id, total_coverage,
                   row_number() over (partition by sample_id order by total_coverage) - 1 as i,
                   count(*) over (partition by sample_id) as n
            from kept
        ) where i = ((n - 1) * 1998 + 1000) // 2000"""
_CTES["observed_unmerged"] = r"""
        select k.sample_id, k.chr, k.start, k.strand, k.avg
        from kept k join kept_caps c using (sample_id)
        where k.total_coverage >= 10 and k.total_coverage < c.cap"""
_CTES["fast"] = _FAST_BODY.format(source="neighbours")
_CTES["known"] = r"""
        select sample_id, chr, start, avg from aligned where avg is not null"""
_CTES["loo"] = r"""
        select sample_id, chr, start, avg, b_dist, f_dist, b_meth, f_meth, fast_res,
               abs(fast_res - avg) as error
        from (
            select *, (b_meth * f_dist + f_meth * b_dist) / nullif(f_dist + b_dist, 0) as fast_res
            from (
                select sample_id, chr, start, avg,
                       start - lag(start) over w as b_dist,
                       lead(start) over w - start as f_dist,
                       lag(avg) over w as b_meth,
                       lead(avg) over w as f_meth
                from known
                window w as (partition by sample_id, chr order by start)
            )
        )"""
_CTES["limits"] = r"""
        select sample_id, n as n_errors, error as "limit" from (
            select sample_id, error,
                   row_number() over (partition by sample_id order by error) - 1 as i,
                   count(*) over (partition by sample_id) as n
            from loo where error is not null
        ) where i = ((n - 1) * 198 + 100) // 200"""
_BIN = r"""case when {d} is null then null when {d} <= 200 then {d}
                when {d} <= 500 then (({d} - 1) // 10 + 1) * 10
                when {d} <= 2000 then (({d} - 1) // 100 + 1) * 100 else -1 end"""
_CTES["training"] = r"""
        select l.sample_id, l.chr, l.start, l.avg, l.b_dist, l.f_dist, l.b_meth, l.f_meth,
               {bb} as b_dist_bin, {fb} as f_dist_bin
        from loo l join limits m using (sample_id)
        where l.error is not null and l.error < m."limit" and l.b_dist <= 1000 and l.f_dist <= 1000""".format(
    bb=_BIN.format(d="l.b_dist"), fb=_BIN.format(d="l.f_dist")
)
_CTES["profile"] = r"""
        select * from (
            select sample_id, f_dist_bin, count(*) as n_rows,
                   case when f_dist_bin = -1 then 0.0
                        when stddev_pop(f_meth) > 0 and stddev_pop(avg) > 0
                        then covar_pop(f_meth, avg) / (stddev_pop(f_meth) * stddev_pop(avg)) end as corr
            from training group by sample_id, f_dist_bin
        ) where corr is not null"""
_CTES["features"] = r"""
        select t.sample_id, t.chr, t.start, t.avg, t.b_meth, t.f_meth, t.b_dist, t.f_dist,
               pb.corr as b_corr, pf.corr as f_corr,
               ln(1 + t.b_meth) as lg_b_meth, ln(1 + t.f_meth) as lg_f_meth,
               ln(1 + t.b_dist) as lg_b_dist, ln(1 + t.f_dist) as lg_f_dist
        from training t
        left join profile pb on pb.sample_id = t.sample_id and pb.f_dist_bin = t.b_dist_bin
        left join profile pf on pf.sample_id = t.sample_id and pf.f_dist_bin = t.f_dist_bin"""
_CTES["site_summary"] = r"""
        select chr, start, count(*) as n_values,
               sum(case when sample = 'imputed' then 1 else 0 end) as n_imputed,
               avg(avg) as mean_avg, min(avg) as min_avg, max(avg) as max_avg,
               case when count(*) > 1 then stddev_samp(avg) end as sd_avg
        from fast where avg is not null group by chr, start"""
_CTES["completeness"] = r"""
        select g.chr, g.start, (select count(*) from samples) as n_samples,
               coalesce(o.n, 0) as n_observed, coalesce(v.n, 0) as n_valued
        from grid g
        left join (select chr, start, count(distinct sample_id) as n from aligned
                   where avg is not null group by chr, start) o using (chr, start)
        left join (select chr, start, count(distinct sample_id) as n from fast group by chr, start) v
          using (chr, start)"""

_DEPENDS.update(
    {
        "kept": ["calls"],
        "kept_caps": ["kept"],
        "observed_unmerged": ["kept_caps"],
        "fast": ["neighbours"],
        "known": ["aligned"],
        "loo": ["known"],
        "limits": ["loo"],
        "training": ["limits"],
        "profile": ["training"],
        "features": ["profile"],
        "site_summary": ["fast"],
        "completeness": ["fast", "samples", "grid", "aligned"],
    }
)

SELECT_CALL_FILES_SQL = with_ctes(
    r"""
    select file_path, sample_id, arrived_at, count(distinct line_no) as n_lines
    from current_lines where regexp_matches(file_path, 'LAB1|rep\d')
    group by file_path, sample_id, arrived_at""",
    "current_lines",
)

QUARANTINE_BAD_LINES_SQL = with_ctes(
    r"""
    select distinct file_path, line_no, sample_id, reason, line from checked where reason is not null""",
    "checked",
)

NORMALISE_CHROMOSOMES_SQL = with_ctes(
    r"""
    select raw_chr, regexp_replace(raw_chr, '(?i)chr', '', 'g') as chr,
           count(*) as n_lines, count(distinct sample_id) as n_samples
    from (
        select sample_id, f1 as raw_chr,
               row_number() over (partition by sample_id, regexp_replace(f1, '(?i)chr', '', 'g'),
                                  cast(f2 as bigint), f6 order by line_no desc) as rn
        from checked where reason is null
    ) where rn = 1 group by raw_chr""",
    "checked",
)

FILE_FORMAT_PROFILE_SQL = with_ctes(
    r"""
    select file_path, sample_id,
           max(case when line_no = 1 then case when starts_with(line, 'track') then 'track'
                                               when starts_with(line, '#') then 'comment'
                                               else 'data' end end) as first_line_kind,
           count(*) filter (where line_no <> 1) as n_data_lines,
           count(*) filter (where line_no <> 1 and nf = 11) as n_fields_11,
           count(*) filter (where line_no <> 1 and nf = 18) as n_fields_18,
           count(*) filter (where line_no <> 1 and nf not in (11, 18)) as n_fields_other,
           count(*) filter (where line_no <> 1 and suffix(line, chr(13))) as n_cr
    from (select distinct file_path, sample_id, line_no, line,
                 len(string_split(line, chr(9))) as nf from current_lines)
    group by file_path, sample_id""",
    "current_lines",
)

REDELIVERED_FILES_SQL = r"""
    with d as (select file_path, arrived_at, count(distinct line_no) as n from bed_lines group by all)
    select file_path, count(*) as deliveries, min(arrived_at) as first_arrived_at,
           max(arrived_at) as last_arrived_at, arg_max(n, arrived_at) as last_lines
    from d group by file_path having count(*) >= 2"""

SAMPLES_TO_REFRESH_SQL = with_ctes(
    r"""
    select sample_id, file_path, max(arrived_at) as arrived_at,
           (select max(c2.arrived_at) from call_lines c2
             where c2.file_path = c.file_path and c2.arrived_at < max(c.arrived_at)) as previous_arrived_at
    from call_lines c group by sample_id, file_path
    having max(arrived_at) > timestamptz '2026-03-01 00:00:00+00'""",
    "call_lines",
)

KEEP_STRANDS_SQL = with_ctes("select * from kept", "kept")

OBSERVED_SITES_UNMERGED_SQL = with_ctes("select * from observed_unmerged", "observed_unmerged")

HIGH_COVERAGE_OUTLIERS_SQL = with_ctes(
    r"""
    select m.sample_id, m.chr, m.start, m.total_coverage, c.cap
    from merged m join caps c using (sample_id) where m.total_coverage >= c.cap""",
    "caps",
)

STRAND_BALANCE_SQL = with_ctes(
    r"""
    select sample_id, strand, count(*) as n_sites,
           count(*) / sum(count(*)) over (partition by sample_id) as share
    from merged group by sample_id, strand""",
    "merged",
)

COVERAGE_HISTOGRAM_SQL = with_ctes(
    r"""
    select sample_id, total_coverage, n_sites,
           sum(n_sites) over (partition by sample_id order by total_coverage) as cum_sites
    from (select sample_id, total_coverage, count(*) as n_sites from merged group by all)""",
    "merged",
)

BLACKLISTED_SITES_SQL = with_ctes(
    r"""
    select g.chr, g.start, g."end", count(*) as n_entries
    from grid g join blacklist b on b.chr = g.chr and b.start = g.start
    group by g.chr, g.start, g."end" """,
    "grid",
    "blacklist",
)

CATALOGUE_DUPLICATES_SQL = with_ctes(
    r"""
    select chr, start, count(*) as n_rows, count(distinct "end") as n_ends
    from catalogue group by chr, start having count(*) > 1""",
    "catalogue",
)

BLACKLIST_HYGIENE_SQL = with_ctes(
    r"""
    select status, count(*) as n_rows, count(distinct (chr, coalesce(start, -1))) as n_distinct
    from (
        select b.chr, b.start,
               case when b.start is null then 'no_start'
                    when exists (select 1 from catalogue c where c.chr = b.chr and c.start = b.start)
                    then 'matches_site' else 'not_a_site' end as status
        from blacklist b
    ) group by status""",
    "catalogue",
    "blacklist",
)

OFF_CATALOGUE_CALLS_SQL = with_ctes(
    r"""
    select o.sample_id, o.chr, count(*) as n_observed,
           count(*) filter (where g.start is null) as n_off
    from observed o left join grid g on g.chr = o.chr and g.start = o.start
    group by o.sample_id, o.chr""",
    "observed",
    "grid",
)

CHROMOSOME_SUMMARY_SQL = with_ctes(
    r"""
    select sample_id, chr, count(*) as n_sites, count(avg) as n_observed,
           count(avg) / count(*) as observed_share, avg(avg) as mean_avg
    from aligned group by sample_id, chr""",
    "aligned",
)

CATALOGUE_GAP_DISTRIBUTION_SQL = with_ctes(
    r"""
    select chr, case when gap <= 200 then '1-200' when gap <= 500 then '201-500'
                     when gap <= 2000 then '501-2000' else '>2000' end as gap_range,
           count(*) as n_gaps, max(gap) as max_gap
    from (select chr, start - lag(start) over (partition by chr order by start) as gap from grid)
    where gap is not null group by all""",
    "grid",
)

MISSING_RUNS_SQL = with_ctes(
    r"""
    select sample_id, chr, min(start) as first_start, max(start) as last_start, count(*) as n_sites,
           max(start) - min(start) as span
    from (
        select *, sum(case when avg is not null then 1 else 0 end)
                      over (partition by sample_id, chr order by start) as grp
        from aligned
    ) where avg is null group by sample_id, chr, grp having count(*) >= 5""",
    "aligned",
)

INTERPOLATE_MISSING_SQL = with_ctes(
    r"""
    select sample_id, chr, start, b_dist, f_dist, b_meth, f_meth,
           (b_meth * f_dist + f_meth * b_dist) / (f_dist + b_dist) as avg
    from neighbours where avg is null and b_dist <= 1000 and f_dist <= 1000""",
    "neighbours",
)

GATE_LOSSES_SQL = with_ctes(
    r"""
    select s.sample_id, coalesce(n_missing, 0) as n_missing, coalesce(n_filled, 0) as n_filled,
           coalesce(n_no_neighbour, 0) as n_no_neighbour, coalesce(n_too_far, 0) as n_too_far
    from samples s left join (
        select sample_id, count(*) as n_missing,
               count(*) filter (where b_dist <= 1000 and f_dist <= 1000) as n_filled,
               count(*) filter (where b_dist is null or f_dist is null) as n_no_neighbour,
               count(*) filter (where b_dist is not null and f_dist is not null
                                and (b_dist > 1000 or f_dist > 1000)) as n_too_far
        from neighbours where avg is null group by sample_id
    ) using (sample_id)""",
    "neighbours",
    "samples",
)

IMPUTATION_YIELD_SQL = with_ctes(
    r"""
    select s.sample_id, (select count(*) from grid) as n_grid,
           coalesce(n_observed, 0) as n_observed, coalesce(n_imputed, 0) as n_imputed,
           (select count(*) from grid) - coalesce(n_observed, 0) - coalesce(n_imputed, 0) as n_dropped,
           (coalesce(n_observed, 0) + coalesce(n_imputed, 0)) / (select count(*) from grid) as coverage_share
    from samples s left join (
        select sample_id, count(*) filter (where sample <> 'imputed') as n_observed,
               count(*) filter (where sample = 'imputed') as n_imputed
        from fast group by sample_id
    ) using (sample_id)""",
    "fast",
    "samples",
    "grid",
)

SITE_COMPLETENESS_SQL = with_ctes("select * from completeness", "completeness")

COMPLETENESS_HISTOGRAM_SQL = with_ctes(
    r"""
    select k, (select count(*) from completeness where n_observed = k) as sites_observed,
              (select count(*) from completeness where n_valued = k) as sites_valued
    from range(0, (select count(*) from samples) + 1) t(k)""",
    "completeness",
)

SITE_COHORT_SUMMARY_SQL = with_ctes("select * from site_summary", "site_summary")

TOP_VARIABLE_SITES_SQL = with_ctes(
    r"""
    select * from (
        select cast(row_number() over (order by sd_avg desc, chr, start) as integer) as rank,
               chr, start, n_values, sd_avg
        from site_summary where n_values >= 2
    ) where rank <= 100""",
    "site_summary",
)

METHYLATION_HISTOGRAM_SQL = with_ctes(
    r"""
    select sample_id, cast(least(floor(avg / 10), 9) as integer) as bin,
           count(*) filter (where sample <> 'imputed') as n_observed,
           count(*) filter (where sample = 'imputed') as n_imputed
    from fast where avg is not null group by all""",
    "fast",
)

GLOBAL_METHYLATION_SQL = with_ctes(
    r"""
    select sample_id, kind, count(*) filter (where sample <> 'imputed') as n_observed,
           avg(avg) filter (where sample <> 'imputed') as mean_observed,
           count(*) as n_all, avg(avg) as mean_all
    from (select *, case when chr = 'MT' then 'MT'
                         when chr in ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15',
                                      '16','17','18','19','20','21','22') then 'autosome'
                         else 'other' end as kind
          from fast where avg is not null)
    group by sample_id, kind""",
    "fast",
)

LEAVE_ONE_OUT_ERROR_SQL = with_ctes("select * from loo", "loo")

ERROR_LIMIT_SQL = with_ctes("select * from limits", "limits")

TRAINING_SITES_SQL = with_ctes("select * from training", "training")

CORRELATION_PROFILE_SQL = with_ctes("select * from profile", "profile")

TRAINING_FEATURES_SQL = with_ctes("select * from features", "features")

FAST_IMPUTE_ACCURACY_SQL = with_ctes(
    r"""
    select sample_id, {fb} as f_dist_bin, count(*) as n_sites, avg(error) as mae,
           sqrt(avg(error * error)) as rmse, max(error) as max_error
    from loo where error is not null and b_dist <= 1000 and f_dist <= 1000 group by all""".format(
        fb=_BIN.format(d="f_dist")
    ),
    "loo",
)

DISTANCE_BIN_COUNTS_SQL = with_ctes(
    r"""
    select sample_id, {fb} as f_dist_bin, count(*) as n_missing,
           count(*) filter (where b_dist is not null and b_dist <= 1000 and f_dist <= 1000) as n_fillable
    from neighbours where avg is null and f_dist is not null group by all""".format(fb=_BIN.format(d="f_dist")),
    "neighbours",
)

SAMPLE_CORRELATION_SQL = with_ctes(
    r"""
    select a.sample_id as sample_a, b.sample_id as sample_b, coalesce(n, 0) as n_common, corr
    from samples a join samples b on a.sample_id < b.sample_id
    left join (
        select x.sample_id as sa, y.sample_id as sb, count(*) as n,
               case when count(*) >= 2 and stddev_pop(x.avg) > 1e-9 and stddev_pop(y.avg) > 1e-9
                    then corr(x.avg, y.avg) end as corr
        from known x join known y on x.chr = y.chr and x.start = y.start and x.sample_id < y.sample_id
        group by all
    ) p on p.sa = a.sample_id and p.sb = b.sample_id""",
    "known",
    "samples",
)

MODEL_METHOD_PER_SAMPLE_SQL = with_ctes(
    r"""
    select s.sample_id, coalesce(n, 0) as n_training,
           case when coalesce(n, 0) >= 5 then 'model' else 'interpolation' end as method
    from samples s left join (select sample_id, count(*) as n from features group by all) using (sample_id)""",
    "features",
    "samples",
)

_CTES["aligned_unmerged"] = r"""
        select s.sample_id, g.chr, g.start, g."end", o.strand, o.avg
        from samples s cross join grid g
        left join observed_unmerged o on o.sample_id = s.sample_id and o.chr = g.chr and o.start = g.start"""
_CTES["neighbours_unmerged"] = _NEIGHBOURS_OVER.format(source="aligned_unmerged")
_DEPENDS.update(
    {"aligned_unmerged": ["observed_unmerged", "grid", "samples"], "neighbours_unmerged": ["aligned_unmerged"]}
)

IMPUTE_COHORT_FAST_UNMERGED_SQL = with_ctes(_FAST_BODY.format(source="neighbours_unmerged"), "neighbours_unmerged")
